"""Walk-forward backtests of three forecasters over the last ``test_size`` rows.

* seasonal naive: the value ``season`` rows earlier, a window lag;
* SARIMA airline model: one grouped pandas task per series (see ``sarima``);
* boosted trees on log sales: one grouped pandas task per series and fold
  (or per series, looping over folds), each fitting on the expanding window.

All take series keys, so the chain-total series and every store's own series
run through the same code. Output rows: keys, forecast_date, model,
actual_sales, predicted_sales.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.operators import boosting, sarima
from storecast.operators.features import GBM_FEATURES
from storecast.operators.series import SERIES_CTES
from storecast.operators.star import STG_CTES
from storecast.session import spread_by

GBM_PARAMS = {"n_trees": 350, "learning_rate": 0.05, "depth": 3, "subsample": 0.9, "seed": 0}


def _key_fields(df: DataFrame, keys: list[str]) -> list[T.StructField]:
    by_name = {f.name: f for f in df.schema.fields}
    return [T.StructField(k, by_name[k].dataType) for k in keys]


def backtest_schema(df: DataFrame, keys: list[str]) -> T.StructType:
    return T.StructType(
        _key_fields(df, keys)
        + [
            T.StructField("forecast_date", T.DateType()),
            T.StructField("model", T.StringType()),
            T.StructField("actual_sales", T.DoubleType()),
            T.StructField("predicted_sales", T.DoubleType()),
        ]
    )


def seasonal_naive(series: DataFrame, keys: list[str], test_size: int = 84, season: int = 7) -> DataFrame:
    """Predict each of the last ``test_size`` rows by the row ``season`` earlier.

    A series of ``test_size + season`` rows or fewer gives no rows.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    whole = Window.partitionBy(*keys)
    ranked = series.select(
        *keys,
        "date",
        "sales",
        F.lag("sales", season).over(w).alias("naive"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    return ranked.filter((F.col("n") > test_size + season) & (F.col("pos") > F.col("n") - test_size)).select(
        *keys,
        F.col("date").alias("forecast_date"),
        F.lit("seasonal_naive").alias("model"),
        F.col("sales").alias("actual_sales"),
        F.col("naive").alias("predicted_sales"),
    )


def seasonal_naive_summary(series: DataFrame, keys: list[str], test_size: int = 84, season: int = 7) -> DataFrame:
    """Per series: its length, first holdout date and seasonal-naive MAE.

    One window pass per series; holdout start and MAE are null when the series
    has fewer than ``test_size + season`` rows.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    ranked = series.select(
        *keys,
        "date",
        F.abs(F.col("sales") - F.lag("sales", season).over(w)).alias("abs_error"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )
    held = (F.col("n") >= test_size + season) & (F.col("pos") > F.col("n") - test_size)
    return ranked.groupBy(*keys).agg(
        F.max("n").cast("bigint").alias("n_days"),
        F.min(F.when(held, F.col("date"))).alias("holdout_start"),
        F.avg(F.when(held, F.col("abs_error"))).alias("mae"),
    )


def sarima_backtest(
    series: DataFrame, keys: list[str], test_size: int = 84, refit_every: int = 14, min_rows: int = 0
) -> DataFrame:
    """One-step SARIMA (0,1,1)(0,1,1)_7 backtest per series; one task per series.

    A series's rows are bounded by its calendar span, so each task holds at
    most a few thousand values however large the store-day table grows.
    """
    schema = backtest_schema(series, keys)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        y = pdf["sales"].to_numpy(dtype=float)
        if len(y) < max(min_rows, 1):
            return pd.DataFrame(columns=names)
        pred = sarima.backtest(y, test_size, refit_every)
        if pred is None:
            return pd.DataFrame(columns=names)
        tail = pdf.iloc[-test_size:]
        out = pd.DataFrame(
            {
                "forecast_date": tail["date"].to_numpy(),
                "model": "sarima",
                "actual_sales": tail["sales"].to_numpy(dtype=float),
                "predicted_sales": pred,
            }
        )
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[names]

    return spread_by(series.select(*keys, "date", "sales"), *keys).groupBy(*keys).applyInPandas(run, schema)


SARIMA_ORDERS = ["ar", "ma", "seasonal_ar", "seasonal_ma"]


def sarima_order_search(series: DataFrame, test_size: int = 84, refit_every: int = 14, min_rows: int = 113) -> DataFrame:
    """Backtest error of the seasonal model for every order of its four terms, 0 or 1.

    Returns ar, ma, seasonal_ar, seasonal_ma, mae and baseline_mae, that of the sales seven
    rows earlier. Each order is fitted in a task of its own on the one series (date,
    sales); a series under ``min_rows`` gives no rows.
    """
    orders = [F.struct(*(F.lit(int(x)).alias(c) for c, x in zip(SARIMA_ORDERS, f"{i:04b}", strict=True))) for i in range(16)]
    rows = series.select("date", F.col("sales").cast("double"), F.explode(F.array(*orders)).alias("o")).select("date", "sales", "o.*")

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < min_rows:
            return pd.DataFrame(columns=[*SARIMA_ORDERS, "mae", "baseline_mae"])
        y = pdf.sort_values("date")["sales"].to_numpy()
        ar, ma, seasonal_ar, seasonal_ma = map(int, key)
        predicted = sarima.order_backtest(y, (ar, seasonal_ar, ma, seasonal_ma), test_size, refit_every)
        mae, baseline = (np.abs(y[-test_size:] - p).mean() for p in (predicted, y[-test_size - 7 : -7]))
        return pd.DataFrame([(*key, mae, baseline)], columns=[*SARIMA_ORDERS, "mae", "baseline_mae"])

    schema = ", ".join([*(f"{c} int" for c in SARIMA_ORDERS), "mae double", "baseline_mae double"])
    return spread_by(rows, *SARIMA_ORDERS).groupBy(*SARIMA_ORDERS).applyInPandas(run, schema)


def _target(sales: np.ndarray) -> np.ndarray:
    """log(1 + sales); negative corrections count as zero sales."""
    return np.log1p(np.maximum(sales, 0.0))


def _from_target(p: np.ndarray) -> np.ndarray:
    return np.maximum(np.expm1(p), 0.0)


def fit_trees_many(trains: list[pd.DataFrame], params: dict | None = None) -> list[boosting.BoostedTrees]:
    """One boosted-tree model per training frame, fitted together."""
    kw = dict(GBM_PARAMS, **(params or {}))
    xs = [t[GBM_FEATURES].to_numpy(dtype=float) for t in trains]
    ys = [_target(t["sales"].to_numpy(dtype=float)) for t in trains]
    return boosting.fit_many(xs, ys, **kw)


def predict_matrix(model: boosting.BoostedTrees, x: np.ndarray) -> np.ndarray:
    """Sales for rows of the model features, in their order."""
    return _from_target(model.predict(x))


def predict_sales(model: boosting.BoostedTrees, rows: pd.DataFrame) -> np.ndarray:
    return predict_matrix(model, rows[GBM_FEATURES].to_numpy(dtype=float))


def _indexed(features: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return features.select(
        *keys,
        "date",
        "sales",
        *[c for c in GBM_FEATURES],
        (F.row_number().over(w) - 1).alias("idx"),
        F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n"),
    )


def gbm_backtest(
    features: DataFrame,
    keys: list[str],
    test_size: int = 84,
    refit_every: int = 7,
    params: dict | None = None,
    parallel_folds: bool = True,
) -> DataFrame:
    """One-step boosted-tree backtest over the last ``test_size`` feature rows.

    Holdout step i is predicted by a model fitted on the first
    start + refit_every * (i // refit_every) rows. With ``parallel_folds`` each
    (series, fold) is its own task: a row is copied once to every fold that
    trains on it or predicts it, at most ceil(test_size / refit_every) copies,
    which spreads one long series over many cores. Without it each series is
    one task that fits all its folds in one batched call (each fit equal to
    its own), the better layout for many series.
    """
    folds = -(-test_size // refit_every)
    schema = backtest_schema(features, keys)
    names = [f.name for f in schema.fields]
    idx = _indexed(features, keys)
    start = F.col("n") - test_size
    first_fold = F.when(F.col("idx") < start, 0).otherwise(F.floor((F.col("idx") - start) / refit_every))
    eligible = idx.filter(start > 0)

    def fit_predict(pdf: pd.DataFrame, fold_list: list[int]) -> list[pd.DataFrame]:
        pdf = pdf.sort_values("idx")
        begin = int(pdf["n"].iloc[0]) - test_size
        splits = []
        for fold in fold_list:
            cutoff = begin + refit_every * fold
            train = pdf[pdf["idx"] < cutoff]
            test = pdf[(pdf["idx"] >= cutoff) & (pdf["idx"] < min(cutoff + refit_every, begin + test_size))]
            if not train.empty and not test.empty:
                splits.append((train, test))
        if not splits:
            return []
        # All folds of the series are fitted together; each equals its own fit.
        models = fit_trees_many([train for train, _ in splits], params)
        outs = []
        for model, (_, test) in zip(models, splits):
            out = pd.DataFrame(
                {
                    "forecast_date": test["date"].to_numpy(),
                    "model": "gbm",
                    "actual_sales": test["sales"].to_numpy(dtype=float),
                    "predicted_sales": predict_sales(model, test),
                }
            )
            for k in keys:
                out.insert(0, k, pdf[k].iloc[0])
            outs.append(out[names])
        return outs

    def per_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        outs = fit_predict(pdf, [int(pdf["fold"].iloc[0])])
        return pd.concat(outs) if outs else pd.DataFrame(columns=names)

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        outs = fit_predict(pdf, list(range(folds)))
        return pd.concat(outs) if outs else pd.DataFrame(columns=names)

    if parallel_folds:
        copies = eligible.withColumn("fold", F.explode(F.sequence(first_fold.cast("int"), F.lit(folds - 1))))
        return spread_by(copies, *keys, "fold").groupBy(*keys, "fold").applyInPandas(per_fold, schema)
    return spread_by(eligible, *keys).groupBy(*keys).applyInPandas(per_series, schema)


def gbm_fit_predict(features: DataFrame, keys: list[str], test_size: int = 84, params: dict | None = None) -> DataFrame:
    """One fit on all but the last ``test_size`` rows; predict those rows."""
    return gbm_backtest(features, keys, test_size=test_size, refit_every=test_size, params=params).drop("model")


def forecast_metrics(backtests: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and model: MAE, the seasonal-naive MAE and the improvement on it."""
    mae = backtests.groupBy(*keys, "model").agg(
        F.avg(F.abs(F.col("actual_sales") - F.col("predicted_sales"))).alias("mae")
    )
    base = mae.filter(F.col("model") == "seasonal_naive").select(*keys, F.col("mae").alias("baseline_mae"))
    joined = mae.join(base, keys, "left")
    improvement = F.when(
        F.col("baseline_mae") != 0, 100.0 * (1.0 - F.col("mae") / F.col("baseline_mae"))
    )
    return joined.select(
        *keys,
        "model",
        "mae",
        "baseline_mae",
        improvement.alias("improvement_pct"),
        F.coalesce(F.col("mae") < F.col("baseline_mae"), F.lit(False)).alias("beats_baseline"),
    )


LEARNED = ["sarima", "gbm"]


def best_model(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """The learned model with the lowest MAE per series; ties go to gbm."""
    learned = metrics.filter(F.col("model").isin(LEARNED))
    # Order by (mae, gbm first): min_by over that struct picks the winner.
    rank = F.struct(F.col("mae"), F.when(F.col("model") == "gbm", 0).otherwise(1))
    return learned.groupBy(*keys).agg(
        F.min_by("model", rank).alias("best_model"),
        F.min_by("mae", rank).alias("best_mae"),
    )


def forecast_gate(metrics: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: whether the best learned model strictly beats seasonal naive."""
    naive = metrics.filter(F.col("model") == "seasonal_naive").select(*keys, F.col("mae").alias("naive_mae"))
    best = best_model(metrics, keys)
    joined = best.join(naive, keys, "left")
    return joined.select(
        *keys,
        "naive_mae",
        "best_model",
        "best_mae",
        F.coalesce(F.col("best_mae") < F.col("naive_mae"), F.lit(False)).alias("passed"),
    )


def residual_band(backtests: DataFrame, best: DataFrame, keys: list[str], z: float = 1.96) -> DataFrame:
    """Population deviation of the chosen model's backtest errors, and z times it."""
    chosen = backtests.join(best.select(*keys, F.col("best_model").alias("model")), [*keys, "model"])
    return chosen.groupBy(*keys, "model").agg(
        F.stddev_pop(F.col("actual_sales") - F.col("predicted_sales")).alias("sigma")
    ).withColumn("half_width", F.lit(z) * F.col("sigma"))


# Reference SQL of the seasonal-naive backtests over the source tables.
SEASONAL_NAIVE_SQL = f"""
WITH {SERIES_CTES},
r AS (SELECT date, sales, lag(sales, 7) OVER (ORDER BY date) AS naive,
             row_number() OVER (ORDER BY date) AS pos, COUNT(*) OVER () AS n FROM series)
SELECT date AS forecast_date, 'seasonal_naive' AS model, sales AS actual_sales, naive AS predicted_sales
FROM r WHERE n > 91 AND pos > n - 84
"""

STORE_SEASONAL_NAIVE_SQL = f"""
WITH {STG_CTES},
s AS (SELECT store_key, sale_date AS date, CAST(SUM(sales) AS DOUBLE) AS sales FROM stg_sales GROUP BY 1, 2),
r AS (SELECT store_key, date, sales, lag(sales, 7) OVER w AS naive, row_number() OVER w AS pos,
             COUNT(*) OVER (PARTITION BY store_key) AS n
      FROM s WINDOW w AS (PARTITION BY store_key ORDER BY date)),
h AS (SELECT store_key, MIN(date) AS holdout_start, AVG(ABS(sales - naive)) AS mae
      FROM r WHERE n >= 91 AND pos > n - 84 GROUP BY store_key)
SELECT l.store_key, l.n_days, h.holdout_start, h.mae
FROM (SELECT store_key, COUNT(*) AS n_days FROM s GROUP BY store_key) l
LEFT JOIN h USING (store_key)
"""
