"""Forecast plans: the chain-total forecast and the per-store forecasts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.calendar import weekday0
from storecast.operators import backtest, features, forecast, series
from storecast.plans.model import StarModel
from storecast.session import materialize

SEGMENT = ["segment"]


@dataclass
class ChainForecast:
    """Backtests, metrics, gate, band and forward forecast of the chain series.

    The three backtests are materialised once in the checkpoint folder; every
    report on them reads that copy instead of fitting again.
    """

    model: StarModel
    test_size: int = 84
    horizon: int = 42
    gbm_params: dict | None = None

    @cached_property
    def series(self) -> DataFrame:
        m = self.model
        return materialize(series.daily_series_marts(m.fct_sales, m.joined_dim_date, m.dim_store))

    @cached_property
    def features(self) -> DataFrame:
        return features.supervised_features(self.series, SEGMENT)

    def naive(self) -> DataFrame:
        return backtest.seasonal_naive(self.series, SEGMENT, self.test_size)

    def sarima(self) -> DataFrame:
        return backtest.sarima_backtest(self.series, SEGMENT, self.test_size, refit_every=14)

    def gbm(self) -> DataFrame:
        return backtest.gbm_backtest(self.features, SEGMENT, self.test_size, refit_every=7, params=self.gbm_params)

    @cached_property
    def backtests(self) -> DataFrame:
        return materialize(self.naive().unionByName(self.sarima()).unionByName(self.gbm()))

    @cached_property
    def metrics(self) -> DataFrame:
        return backtest.forecast_metrics(self.backtests, SEGMENT)

    @cached_property
    def best(self) -> DataFrame:
        return backtest.best_model(self.metrics, SEGMENT)

    @cached_property
    def gate(self) -> DataFrame:
        return backtest.forecast_gate(self.metrics, SEGMENT)

    @cached_property
    def band(self) -> DataFrame:
        return backtest.residual_band(self.backtests, self.best, SEGMENT)

    @cached_property
    def calendar(self) -> DataFrame:
        return series.future_calendar(self.series, SEGMENT, self.horizon)

    @cached_property
    def future(self) -> DataFrame:
        feats = features.with_features(self.series, SEGMENT)
        return materialize(forecast.forecast_future(feats, self.calendar, self.band, SEGMENT, self.gbm_params))

    def trial_forecasts(self, held_back: range = range(84, 41, -7)) -> DataFrame:
        """Forecasts made as if the last rows of the series were not known yet.

        Each number of rows in ``held_back`` gives a series that ends that much earlier.
        All are forecast as one keyed job, each from its own features and weekday means.
        Returns segment (the rows held back), step, forecast_date, predicted_sales and
        naive_sales, those of the latest known date on the same weekday. A series that is
        too short for a backtest gives no rows.
        """
        whole = Window.partitionBy(*SEGMENT)
        n = F.count(F.lit(1)).over(whole)
        trials = materialize(
            self.series.withColumns({"n": n, "left": n - F.row_number().over(whole.orderBy("date"))})
            .withColumn("held", F.explode(F.array(*map(F.lit, held_back))))
            .where((F.col("n") >= self.test_size + 29) & (F.col("left") >= F.col("held")))
            .select(F.col("held").cast("string").alias("segment"), "date", "sales", "promo_rate", "open_stores")
        )
        ahead = forecast.forecast_future(
            features.with_features(trials, SEGMENT), series.future_calendar(trials, SEGMENT, self.horizon), None, SEGMENT, self.gbm_params
        )
        naive = trials.groupBy(*SEGMENT, weekday0(F.col("date")).alias("dow")).agg(F.max_by("sales", "date").alias("naive_sales"))
        return (
            ahead.withColumn("dow", weekday0(F.col("forecast_date")))
            .join(naive, [*SEGMENT, "dow"], "left")
            .select(*SEGMENT, "step", "forecast_date", "predicted_sales", "naive_sales")
        )

    def horizon_backtest(self) -> DataFrame:
        """Accuracy of the trial forecasts by days ahead, and how often the band holds."""
        actual = self.series.select(F.col("date").alias("forecast_date"), F.col("sales").alias("actual_sales"))
        compared = (
            self.trial_forecasts()
            .join(actual, "forecast_date", "left")
            .withColumn("half_width", self.band.select("half_width").scalar())
        )
        error = F.abs(F.col("actual_sales") - F.col("predicted_sales"))
        return compared.groupBy(F.col("step").alias("days_ahead")).agg(
            F.count("actual_sales").alias("n_forecasts"),
            F.avg(error).alias("mae"),
            F.avg(F.abs(F.col("actual_sales") - F.col("naive_sales"))).alias("naive_mae"),
            F.avg((error <= F.col("half_width")).cast("double")).alias("band_coverage"),
        )

    @cached_property
    def mart(self) -> DataFrame:
        part = forecast.backtest_rows(self.backtests, self.best, self.band, SEGMENT)
        return forecast.forecast_mart(part, self.future)


@dataclass
class StoreForecasts:
    """Every store's own series, backtests and 42-day forecast in one job."""

    model: StarModel
    test_size: int = 84
    horizon: int = 42
    gbm_params: dict | None = None

    @cached_property
    def series(self) -> DataFrame:
        return series.store_daily_series(self.model.stg_sales)

    def long_series(self, min_rows: int) -> DataFrame:
        """Series of stores with at least ``min_rows`` days, with their length.

        The length is a window count over the store's partition, which the
        feature windows that follow reuse, so the series is built once.
        """
        n = F.count(F.lit(1)).over(Window.partitionBy("store_key"))
        return self.series.withColumn("n_days", n.cast("bigint")).filter(F.col("n_days") >= min_rows)

    def seasonal_naive_summary(self) -> DataFrame:
        """Per store: series length, first holdout date and seasonal-naive MAE."""
        return backtest.seasonal_naive_summary(self.series, ["store_key"], self.test_size).select(
            "store_key", "n_days", "holdout_start", "mae"
        )

    def sarima(self, min_rows: int = 120) -> DataFrame:
        return backtest.sarima_backtest(self.series, ["store_key"], self.test_size, 14, min_rows=min_rows).select(
            "store_key", "forecast_date", "actual_sales", "predicted_sales"
        )

    def forecasts(self, min_rows: int = 113) -> DataFrame:
        keys = ["store_key"]
        eligible = self.long_series(min_rows)
        feats = features.with_features(eligible, keys)
        cal = series.future_calendar(eligible, keys, self.horizon)
        fut = forecast.backtest_and_forecast(feats, cal, keys, self.test_size, 7, self.gbm_params)
        return fut.select("store_key", "forecast_date", "predicted_sales", "yhat_lower", "yhat_upper")

    def metrics(self, min_rows: int = 120) -> DataFrame:
        """Per store: MAE of the three backtests on its last 84 days, and its gate.

        Stores with fewer than ``min_rows`` days are left out, so every model is
        scored on the same holdout dates.
        """
        keys = ["store_key"]
        eligible = self.long_series(min_rows)
        kept = eligible.groupBy(*keys).agg(F.max("n_days").alias("n_days"))
        feats = features.supervised_features(eligible, keys)
        runs = (
            backtest.seasonal_naive(eligible, keys, self.test_size)
            .unionByName(backtest.sarima_backtest(eligible, keys, self.test_size, 14))
            .unionByName(
                backtest.gbm_backtest(feats, keys, self.test_size, 7, params=self.gbm_params, parallel_folds=False)
            )
        )
        metrics = backtest.forecast_metrics(materialize(runs), keys)
        wide = metrics.groupBy(*keys).pivot("model", ["seasonal_naive", "sarima", "gbm"]).agg(F.first("mae"))
        gate = backtest.forecast_gate(metrics, keys)
        return (
            kept.join(wide, keys)
            .join(gate.select(*keys, "best_model", "best_mae", "passed"), keys)
            .select(
                "store_key",
                "n_days",
                F.col("seasonal_naive").alias("naive_mae"),
                F.col("sarima").alias("sarima_mae"),
                F.col("gbm").alias("gbm_mae"),
                "best_model",
                "best_mae",
                "passed",
            )
        )


def coherent_forecasts(chain: DataFrame, stores: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One set of forecasts for stores, store formats and the chain whose figures add up.

    The chain's forecast stands. It is divided among the stores in proportion to their own
    forecasts of that day, equally if these are all 0, and a format has the sum of its
    stores. Days that the chain's forecast lacks are left out. Stores without a row in
    ``dim_store`` belong to the format null.
    """
    days = chain.select("forecast_date", F.col("predicted_sales").alias("total"))
    stores = materialize(stores)  # used twice below, but its models are fitted once
    # Sums per day are bounded by the calendar, so no day's stores have to meet in one task.
    sums = stores.groupBy("forecast_date").agg(F.sum("predicted_sales").alias("day_sum"), F.count(F.lit(1)).alias("day_stores"))
    share = F.when(F.col("day_sum") > 0, F.col("predicted_sales") / F.col("day_sum")).otherwise(1 / F.col("day_stores"))
    divided = materialize(
        stores.join(F.broadcast(days.join(sums, "forecast_date")), "forecast_date")
        .join(dim_store.select("store_key", "store_type"), "store_key", "left")
        .select("forecast_date", "store_type", "store_key", (F.col("total") * share).alias("predicted_sales"))
    )
    columns = ["forecast_date", "level", "store_type", "store_key", "predicted_sales"]
    formats = divided.groupBy("forecast_date", "store_type").agg(F.sum("predicted_sales").alias("predicted_sales"))
    none = F.lit(None)
    return (
        days.select("forecast_date", F.lit("total").alias("level"), none.cast("string").alias("store_type"), none.cast("long").alias("store_key"), F.col("total").alias("predicted_sales"))
        .unionByName(formats.select("forecast_date", F.lit("store_type").alias("level"), "store_type", none.cast("long").alias("store_key"), "predicted_sales"))
        .unionByName(divided.withColumn("level", F.lit("store")).select(*columns))
    )
