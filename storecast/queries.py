"""Named jobs over a folder of source tables.

Each function takes a session and the folder holding ``store_master``,
``store_days``, ``pos_receipts`` and ``public_holidays`` as Parquet, and returns
the job's result as a DataFrame. Jobs that store tables or files do so through
the session's catalog and its shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators import (
    backtest, drift, features, quality, reports, revisions, series, star,
)
from storecast.plans.forecasting import ChainForecast, StoreForecasts
from storecast.plans.forecasting import coherent_forecasts as divide_chain_forecast
from storecast.plans.model import StarModel
from storecast.plans import jobs
from storecast.session import job_folder
from storecast.sources.tables import Sources, file_version, table_path
from storecast.streaming import alerts
from storecast.streaming import jobs as streaming


# ---------------------------------------------------------------- models
def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged store-day rows: store_key, cast measures, nulls defaulted."""
    return StarModel(spark, data_dir).stg_sales


def stg_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged store rows with the decoded assortment name."""
    return StarModel(spark, data_dir).stg_store


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension, one row per staged store row."""
    return StarModel(spark, data_dir).dim_store


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the observed sale dates."""
    return StarModel(spark, data_dir).dim_date


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with surrogate and date keys."""
    return StarModel(spark, data_dir).fct_sales


def fact_date_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts with their calendar attributes."""
    m = StarModel(spark, data_dir)
    return star.fact_date_join(m.fct_sales, m.dim_date)


def fact_store_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts with their store attributes (inner join)."""
    m = StarModel(spark, data_dir)
    return star.fact_store_join(m.fct_sales, m.dim_store)


def open_day_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open store-days with ISO weekday, sales and promotion flag."""
    return StarModel(spark, data_dir).open_day_panel


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day rows with every model input present."""
    return star.complete_cases(Sources(spark, data_dir).store_days)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day rows with the calendar's holiday code and school-holiday rule."""
    s = Sources(spark, data_dir)
    return star.holiday_calendar(s.store_days, s.public_holidays)


def store_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every store on every day of the extract span, gaps filled with zeros."""
    m = StarModel(spark, data_dir)
    return star.store_day_grid(m.sources.store_master, m.stg_sales)


# ---------------------------------------------------------------- reports
def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-wide daily sales report."""
    return StarModel(spark, data_dir).daily_sales


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store sales report."""
    return StarModel(spark, data_dir).store_summary


def kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard headline figures."""
    return reports.kpi(StarModel(spark, data_dir).daily_sales)


def store_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stores with sales facts."""
    return reports.store_count(StarModel(spark, data_dir).store_summary)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and customers per calendar month."""
    return reports.monthly_sales(StarModel(spark, data_dir).daily_sales)


def daily_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales of the last 120 days."""
    return reports.daily_recent(StarModel(spark, data_dir).daily_sales)


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 stores with the highest total sales."""
    return reports.top_stores(StarModel(spark, data_dir).store_summary)


def scalar_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with the store count and last day on every row."""
    m = StarModel(spark, data_dir)
    return reports.scalar_attach(m.daily_sales, m.dim_store)


def promo_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean open-day sales with and without promotion."""
    return reports.promo_bars(StarModel(spark, data_dir).open_day_panel)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity summary of the raw store-day extract."""
    return reports.panel_profile(Sources(spark, data_dir).store_days)


def sales_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of open-day sales per store format."""
    m = StarModel(spark, data_dir)
    return reports.sales_quantiles_approx(m.fct_sales, m.dim_store)


def _receipts_after(rows: DataFrame, last_day: DataFrame) -> DataFrame:
    """Receipts rung up after the one date in ``last_day``; uploads of one receipt agree on when that was."""
    return rows.where(F.to_date("rung_at") > last_day.scalar())


# ---------------------------------------------------------------- checks
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the nine columns that must be filled."""
    return quality.check_not_null(StarModel(spark, data_dir).tables())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the four columns that must be unique."""
    return quality.check_unique(StarModel(spark, data_dir).tables())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets of the coded columns."""
    return quality.check_accepted_values(StarModel(spark, data_dir).tables())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact keys without a dimension row."""
    return quality.check_relationships(StarModel(spark, data_dir).tables())


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 20 checks with failures and verdict per check."""
    return quality.quality_suite(spark, StarModel(spark, data_dir).tables())


# ---------------------------------------------------------------- series and features
def _chain(spark: SparkSession, data_dir: str) -> ChainForecast:
    return ChainForecast(StarModel(spark, data_dir))


SERIES_COLUMNS = ["date", "sales", "promo_rate", "open_stores"]


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-total daily series from staged rows, promo rate over all stores seen."""
    return series.daily_series(StarModel(spark, data_dir).stg_sales).select(*SERIES_COLUMNS)


def daily_series_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain-total daily series from the star schema; the forecasts' input."""
    m = StarModel(spark, data_dir)
    return series.daily_series_marts(m.fct_sales, m.joined_dim_date, m.dim_store).select(*SERIES_COLUMNS)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean promotion rate and open stores per weekday of the chain series."""
    return series.weekday_profile(_chain(spark, data_dir).series, ["segment"]).drop("segment")


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 dates after the chain series with their weekday profile values."""
    return _chain(spark, data_dir).calendar.drop("segment")


def history_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 120 rows of the chain series."""
    return reports.window_last_rows(_chain(spark, data_dir).series, "date", 120, ["segment"]).select("date", "sales")


def _chain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_features(_chain(spark, data_dir).series, ["segment"])


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales 1, 7, 14, 21 and 28 rows back."""
    return _chain_features(spark, data_dir).select("date", "sales", *[f"lag_{k}" for k in features.LAGS])


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of the previous 7 and 28 rows."""
    return _chain_features(spark, data_dir).select("date", "roll_mean_7", "roll_mean_28")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample deviation of the previous 7 rows."""
    return _chain_features(spark, data_dir).select("date", "roll_std_7")


def same_weekday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the sales 7, 14, 21 and 28 rows back."""
    return _chain_features(spark, data_dir).select("date", "samedow_mean_4")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, month, day of year with its yearly sine and cosine, and trend."""
    return _chain_features(spark, data_dir).select("date", "dow", "month", "doy", "doy_sin", "doy_cos", "trend")


def supervised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete feature rows of the chain series."""
    return _chain(spark, data_dir).features.select(*features.SUPERVISED_COLUMNS)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold and expanding training window of each holdout row."""
    return features.walk_forward_folds(_chain(spark, data_dir).features, ["segment"]).drop("segment")


# ---------------------------------------------------------------- backtests and forecasts
BACKTEST_COLUMNS = ["forecast_date", "model", "actual_sales", "predicted_sales"]


def backtest_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive predictions of the last 84 days."""
    return _chain(spark, data_dir).naive().select(*BACKTEST_COLUMNS)


def backtest_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step SARIMA airline-model backtest of the last 84 days."""
    return _chain(spark, data_dir).sarima().select(*BACKTEST_COLUMNS)


def backtest_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step boosted-tree backtest of the last 84 days, refitted weekly."""
    return _chain(spark, data_dir).gbm().select(*BACKTEST_COLUMNS)


def gbm_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree fit on all but the last 84 rows, predicting those rows."""
    return backtest.gbm_fit_predict(_chain(spark, data_dir).features, ["segment"]).select(
        "forecast_date", "actual_sales", "predicted_sales"
    )


METRIC_COLUMNS = ["model", "mae", "baseline_mae", "improvement_pct", "beats_baseline"]


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the three backtests against the seasonal-naive baseline."""
    return _chain(spark, data_dir).metrics.select(*METRIC_COLUMNS)


def metrics_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast models by ascending MAE."""
    return _chain(spark, data_dir).metrics.select(*METRIC_COLUMNS).orderBy("mae", "model")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned model with the lowest backtest MAE."""
    return _chain(spark, data_dir).best.select("best_model", "best_mae")


def forecast_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the best learned model beats seasonal naive, as a column."""
    return _chain(spark, data_dir).gate.select("segment", "naive_mae", "best_model", "best_mae", "passed")


def residual_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population deviation of the chosen model's errors and the band half-width."""
    return _chain(spark, data_dir).band.select("segment", "model", "sigma", "half_width")


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive 42-day chain forecast with its band."""
    return _chain(spark, data_dir).future.select(
        "step", "forecast_date", "model", "predicted_sales", "yhat_lower", "yhat_upper"
    )


def forecast_backtest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows of the chosen model's backtest."""
    return (
        _chain(spark, data_dir)
        .mart.filter(~F.col("is_future"))
        .select("forecast_date", "actual_sales", "predicted_sales", "model")
        .orderBy("forecast_date")
    )


def forecast_future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard rows of the forward forecast."""
    return (
        _chain(spark, data_dir)
        .mart.filter(F.col("is_future"))
        .select("forecast_date", "predicted_sales", "yhat_lower", "yhat_upper", "model")
        .orderBy("forecast_date")
    )


def store_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive MAE of every store's own series."""
    return StoreForecasts(StarModel(spark, data_dir)).seasonal_naive_summary()


def store_sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """SARIMA backtest of every store with at least 120 days."""
    return StoreForecasts(StarModel(spark, data_dir)).sarima()


def store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """42-day boosted-tree forecast with band for every store with enough history."""
    return StoreForecasts(StarModel(spark, data_dir)).forecasts()


# ---------------------------------------------------------------- jobs, files and catalog
def ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract store and store-day sources to CSV and reload the landing tables."""
    return jobs.ingest_load(spark, data_dir)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging views and star tables, rows per model."""
    return jobs.warehouse_build(spark, data_dir)


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, gate and forecast the chain; the stored forecast table."""
    return jobs.forecast_job(spark, data_dir)


def promo_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion lift stored as the one-row promo_effect table."""
    return jobs.promo_lift_job(spark, data_dir)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting views published and every published object counted."""
    return jobs.publish_reports(spark, data_dir)


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dashboard extracts written as files, rows per extract."""
    return jobs.dashboard_extracts(spark, data_dir)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven nightly stages with their outcome."""
    return jobs.nightly_refresh(spark, data_dir)


def raw_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sales landing table after two loads, read through a view."""
    return jobs.raw_reload_twice(spark, data_dir)


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-store report stored as a replaced table."""
    return jobs.replace_store_summary(spark, data_dir)


def view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report read through its published view."""
    return jobs.publish_daily_sales_view(spark, data_dir)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report written as headered CSV and read back."""
    return jobs.daily_sales_csv(spark, data_dir)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the source tables; null for a missing table."""
    return jobs.source_row_audit(spark, data_dir)


def _stream_source(data_dir: str, table: str, version: str) -> str:
    """Streams read folders: the table's own, or the data folder if the table is one file."""
    return data_dir if version else table_path(data_dir, table)


def receipts_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-day sales maintained from the receipt stream."""
    version = file_version(spark, table_path(data_dir, "pos_receipts"))
    root = job_folder(spark, "receipts_stream", data_dir, version)
    pattern = "pos_receipts.parquet" if version else None
    return streaming.receipts_stream_rollup(spark, _stream_source(data_dir, "pos_receipts", version), root, pattern)


def store_day_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current store-day table maintained from the extract stream."""
    version = file_version(spark, table_path(data_dir, "store_days"))
    root = job_folder(spark, "store_day_stream", data_dir, version)
    pattern = "store_days.parquet" if version else None
    return streaming.store_day_stream_upsert(spark, _stream_source(data_dir, "store_days", version), root, pattern)


def store_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store MAE of the three backtests and whether a learned model beats naive."""
    return StoreForecasts(StarModel(spark, data_dir)).metrics()


def daily_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain totals per sale date as known after each night that changed them."""
    version = file_version(spark, table_path(data_dir, "store_days"))
    folder = job_folder(spark, "daily_sales_revisions", data_dir, version)
    return revisions.revise_daily_sales(spark, Sources(spark, data_dir).store_days, folder)


def clean_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with its status after a load that the data checks accept."""
    columns = ["store_id", "sale_date", "extracted_at", "sales", "customers", "status"]
    return jobs.clean_sales_load(spark, data_dir).select(*columns)


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error of the seasonal model on the chain series for 16 orders."""
    return backtest.sarima_order_search(_chain(spark, data_dir).series)


def forecast_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the 42-day chain forecast at each number of days ahead."""
    return _chain(spark, data_dir).horizon_backtest()


def coherent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """42-day forecasts of stores, store formats and the chain that add up."""
    model = StarModel(spark, data_dir)
    return divide_chain_forecast(ChainForecast(model).future, StoreForecasts(model).forecasts(), model.dim_store)


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each night's extract differs from the same weekday of the four weeks before."""
    version = file_version(spark, table_path(data_dir, "store_days"))
    folder = job_folder(spark, "extract_drift", data_dir, version)
    return drift.extract_drift(spark, Sources(spark, data_dir).store_days, folder)


def silent_store_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert for every store that stops reporting while the chain goes on."""
    version = file_version(spark, table_path(data_dir, "store_days"))
    root = job_folder(spark, "silent_stores", data_dir, version)
    pattern = "store_days.parquet" if version else None
    return alerts.silent_store_alerts(spark, _stream_source(data_dir, "store_days", version), root, pattern)
