"""Loads that follow or overlap each other, streams over both table layouts, and small panels."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyarrow import parquet

from storecast import queries
from storecast.operators import boosting
from storecast.operators.backtest import seasonal_naive_summary
from storecast.sources import catalog

PANEL = "store_key long, day_of_week int, promo int, sales double"


def test_results_and_views_survive_a_reload(spark):
    catalog.raw_reload(spark, spark.range(3), "raw.reload_test")
    catalog.view_publish(spark, {"raw.reload_view": "SELECT count(*) AS n FROM raw.reload_test"})
    earlier = catalog.table_replace(spark, spark.range(4), "raw.replace_test")
    assert catalog.raw_reload(spark, spark.range(5), "raw.reload_test") == 5
    catalog.table_replace(spark, spark.range(6).selectExpr("id AS other"), "raw.replace_test")
    assert spark.table("raw.reload_view").first().n == 5
    assert earlier.count() == 4
    assert spark.table("raw.replace_test").columns == ["other"]


def test_loads_at_the_same_time_both_succeed(spark):
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda n: catalog.raw_reload(spark, spark.range(n), "raw.busy_test"), range(10, 16)))
    assert counts == list(range(10, 16))
    assert spark.table("raw.busy_test").count() in counts


@pytest.mark.parametrize(("days", "scored"), [(90, False), (91, True), (92, True)])
def test_seasonal_naive_needs_91_days(spark, days, scored):
    start = datetime.date(2021, 1, 1)
    rows = [(1, start + datetime.timedelta(i), float(i)) for i in range(days)]
    row = seasonal_naive_summary(spark.createDataFrame(rows, "store_key long, date date, sales double"), ["store_key"]).first()
    assert row.n_days == days
    assert row.mae == (7.0 if scored else None)


def test_every_midpoint_can_be_a_split():
    x = np.random.default_rng(5).permutation(300).astype(float)[:, None]
    y = np.where(x[:, 0] < 217.5, 1.0, 2.0)
    errors = {}
    for cut in np.sort(x[:, 0])[:-1] + 0.5:
        left, right = y[x[:, 0] < cut], y[x[:, 0] > cut]
        errors[cut] = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
    tree = boosting.fit(x, y, n_trees=1, learning_rate=1.0, depth=1, subsample=1.0)
    assert tree.threshold[0, 0] == min(errors, key=errors.get) == 217.5
