"""Data checks on dirty rows, store-day merges in any batching, and the
streaming jobs across stops, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from storecast.operators import quality, staging, star
from storecast.schemas import STORE_DAYS, STORE_MASTER
from storecast.streaming import jobs as streaming


def models(spark, stores, days):
    sm = spark.createDataFrame(stores, STORE_MASTER)
    sd = spark.createDataFrame(days, STORE_DAYS)
    stg_sales, stg_store = staging.stg_sales(sd), staging.stg_store(sm)
    return {
        "stg_sales": stg_sales,
        "stg_store": stg_store,
        "dim_store": star.dim_store(stg_store),
        "dim_date": star.dim_date(sd),
        "fct_sales": star.fct_sales(stg_sales),
    }


T0 = dt.datetime(2022, 1, 3, 1, 0)
D0 = dt.date(2022, 1, 3)
CLEAN_STORES = [(1, "a", "a", 100.0, "x"), (2, "b", "c", None, None)]
CLEAN_DAYS = [
    (1, 1, D0, 100, 10, 1, 0, "0", 0, T0),
    (2, 1, D0, 50, 5, 1, 1, None, None, T0),
    (22, 2, D0 + dt.timedelta(days=1), None, None, None, None, None, None, T0),
]


def suite(spark, stores, days):
    return {(r["table_name"], r["column_name"], r["check_name"]): r for r in quality.quality_suite(spark, models(spark, stores, days)).collect()}


def test_clean_tables_pass_all_twenty_checks(spark):
    stores = CLEAN_STORES + [(22, "c", "b", 5.0, "y")]
    got = suite(spark, stores, CLEAN_DAYS)
    assert len(got) == 20 and all(r["passed"] for r in got.values())


def test_each_kind_of_check_fails_on_dirty_rows(spark):
    # Invented dirty rows: a repeated store key, a repeated store-day, a flag of 2, an orphan store.
    stores = CLEAN_STORES + [(2, "b", "zz", None, None)]
    days = CLEAN_DAYS + [(1, 1, D0, 100, 10, 2, 0, "0", 0, T0), (99, 1, D0, 1, 1, 1, 1, "0", 0, T0)]
    got = suite(spark, stores, days)
    assert not got[("stg_store", "store_key", "unique")]["passed"]
    assert not got[("fct_sales", "sales_key", "unique")]["passed"]
    assert got[("fct_sales", "open_flag", "accepted_values")]["failures"] == 1
    assert got[("fct_sales", "store_key", "relationships")]["failures"] == 2
    assert got[("fct_sales", "date_key", "relationships")]["passed"]
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_failure(list(got.values()))
    rel = quality.check_relationships(models(spark, stores, days)).collect()
    assert sorted((r["value"], r["rows"]) for r in rel) == [("22", 1), ("99", 1)]


def test_sales_key_does_not_overflow_and_iso_week(spark):
    days = [(22, 1, dt.date(2013, 12, 30), 1, 1, 1, 0, "0", 0, T0), (120, 7, dt.date(2021, 1, 3), 1, 1, 1, 0, "0", 0, T0)]
    m = models(spark, CLEAN_STORES, days)
    keys = sorted(r["sales_key"] for r in m["fct_sales"].collect())
    assert keys == [22 * 100000000 + 20131230, 120 * 100000000 + 20210103]
    dd = {r["date_day"]: r for r in m["dim_date"].collect()}
    assert (dd[dt.date(2013, 12, 30)]["week_of_year"], dd[dt.date(2013, 12, 30)]["year"], dd[dt.date(2013, 12, 30)]["day_of_week"]) == (1, 2013, 1)
    assert (dd[dt.date(2021, 1, 3)]["week_of_year"], dd[dt.date(2021, 1, 3)]["day_name"], dd[dt.date(2021, 1, 3)]["month_name"]) == (53, "Sunday", "Jan")


def split_files(spark, df, order_col, parts, folder):
    """Write ``df`` in ``order_col`` order as ``parts`` files, oldest first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]
