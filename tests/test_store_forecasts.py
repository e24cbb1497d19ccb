"""Per-store forecasting jobs on the smallest data folder."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from storecast import queries as q


def test_store_forecast_metrics_agree_with_parts(spark, sf0001):
    metrics = q.store_forecast_metrics(spark, sf0001).toPandas().set_index("store_key")
    naive = q.store_seasonal_naive(spark, sf0001).toPandas().set_index("store_key")
    assert len(metrics) > 0 and (metrics.n_days >= 120).all()
    for store, row in metrics.iterrows():
        assert np.isclose(row.naive_mae, naive.loc[store, "mae"])
        learned = {"sarima": row.sarima_mae, "gbm": row.gbm_mae}
        assert row.best_mae == min(learned.values())
        assert learned[row.best_model] == row.best_mae
        assert row.passed == (row.best_mae < row.naive_mae)


def test_store_forecasts_have_42_banded_days_after_each_series(spark, sf0001):
    fc = q.store_forecasts(spark, sf0001).toPandas()
    stg = q.stg_sales(spark, sf0001)
    last = {
        r["store_key"]: (r["last"], r["n"])
        for r in stg.groupBy("store_key").agg(F.max("sale_date").alias("last"), F.countDistinct("sale_date").alias("n")).collect()
    }
    eligible = {k for k, (_, n) in last.items() if n >= 113}
    assert set(fc.store_key) == eligible
    for store, rows in fc.groupby("store_key"):
        rows = rows.sort_values("forecast_date")
        assert list(rows.forecast_date) == [last[store][0] + dt.timedelta(days=s) for s in range(1, 43)]
        assert (rows.yhat_lower >= 0).all() and (rows.yhat_lower <= rows.predicted_sales).all()
        assert (rows.predicted_sales <= rows.yhat_upper).all() and np.isfinite(rows.predicted_sales).all()


def test_store_sarima_covers_last_84_days_of_long_series(spark, sf0001):
    bt = q.store_sarima_backtest(spark, sf0001).toPandas()
    for _, rows in bt.groupby("store_key"):
        assert len(rows) == 84 and np.isfinite(rows.predicted_sales).all()
