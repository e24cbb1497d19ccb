"""Every job with an exact SQL statement equals that statement run by DuckDB.

Runs on sf0.01 and on the odd folder (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import duckdb
import pytest
from frames import assert_same_rows

from storecast import queries as q
from storecast.operators import (
    backtest, clean_load, features, reports, revisions, series, staging, star,
)
from storecast.streaming import alerts

SQL = {
    "stg_sales": (q.stg_sales, staging.STG_SALES_SQL),
    "stg_store": (q.stg_store, staging.STG_STORE_SQL),
    "dim_store": (q.dim_store, star.DIM_STORE_SQL),
    "dim_date": (q.dim_date, star.DIM_DATE_SQL),
    "fct_sales": (q.fct_sales, star.FCT_SALES_SQL),
    "fact_date_join": (q.fact_date_join, star.FACT_DATE_JOIN_SQL),
    "fact_store_join": (q.fact_store_join, star.FACT_STORE_JOIN_SQL),
    "open_day_panel": (q.open_day_panel, star.OPEN_DAY_PANEL_SQL),
    "complete_cases": (q.complete_cases, star.COMPLETE_CASES_SQL),
    "holiday_calendar": (q.holiday_calendar, star.HOLIDAY_CALENDAR_SQL),
    "store_day_grid": (q.store_day_grid, star.STORE_DAY_GRID_SQL),
    "daily_sales": (q.daily_sales, reports.DAILY_SALES_SQL),
    "store_summary": (q.store_summary, reports.STORE_SUMMARY_SQL),
    "kpi": (q.kpi, reports.KPI_SQL),
    "store_count": (q.store_count, reports.STORE_COUNT_SQL),
    "monthly_sales": (q.monthly_sales, reports.MONTHLY_SALES_SQL),
    "daily_recent": (q.daily_recent, reports.DAILY_RECENT_SQL),
    "top_stores": (q.top_stores, reports.TOP_STORES_SQL),
    "scalar_attach": (q.scalar_attach, reports.SCALAR_ATTACH_SQL),
    "promo_bars": (q.promo_bars, reports.PROMO_BARS_SQL),
    "panel_profile": (q.panel_profile, reports.PANEL_PROFILE_SQL),
    "daily_series": (q.daily_series, series.DAILY_SERIES_SQL),
    "daily_series_marts": (q.daily_series_marts, series.DAILY_SERIES_MARTS_SQL),
    "weekday_profile": (q.weekday_profile, series.WEEKDAY_PROFILE_SQL),
    "future_calendar": (q.future_calendar, series.FUTURE_CALENDAR_SQL),
    "history_tail": (q.history_tail, series.HISTORY_TAIL_SQL),
    "lag_features": (q.lag_features, features.LAG_FEATURES_SQL),
    "rolling_means": (q.rolling_means, features.ROLLING_MEANS_SQL),
    "rolling_std": (q.rolling_std, features.ROLLING_STD_SQL),
    "same_weekday_mean": (q.same_weekday_mean, features.SAME_WEEKDAY_MEAN_SQL),
    "calendar_features": (q.calendar_features, features.CALENDAR_FEATURES_SQL),
    "supervised_features": (q.supervised_features, features.SUPERVISED_FEATURES_SQL),
    "walk_forward_folds": (q.walk_forward_folds, features.WALK_FORWARD_FOLDS_SQL),
    "backtest_seasonal_naive": (q.backtest_seasonal_naive, backtest.SEASONAL_NAIVE_SQL),
    "store_seasonal_naive": (q.store_seasonal_naive, backtest.STORE_SEASONAL_NAIVE_SQL),
    "table_replace": (q.table_replace, reports.STORE_SUMMARY_SQL),
    "view_publish": (q.view_publish, reports.DAILY_SALES_SQL),
    "csv_sink": (q.csv_sink, reports.DAILY_SALES_SQL),
    "raw_reload": (q.raw_reload, "SELECT * FROM store_days"),
    "daily_sales_revisions": (q.daily_sales_revisions, revisions.DAILY_SALES_REVISIONS_SQL),
    "clean_sales_load": (q.clean_sales_load, clean_load.CLEAN_SALES_LOAD_SQL),
    "silent_store_alerts": (q.silent_store_alerts, alerts.SILENT_STORE_ALERTS_SQL),
}
ORDERED = {"monthly_sales", "daily_recent", "top_stores"}
TABLES = ["store_master", "store_days", "pos_receipts", "public_holidays"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    fn, sql = SQL[name]
    actual = fn(spark, data_dir).toPandas()
    expected = duck(data_dir).sql(sql).df()
    assert_same_rows(actual, expected, ordered=name in ORDERED, rel=1e-6)
