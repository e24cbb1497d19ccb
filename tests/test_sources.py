"""Source files: header renaming, CSV round trips and the landing reload."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from frames import assert_same_rows
from storecast.session import spread_by
from storecast.sources import catalog
from storecast.sources.tables import read_table


def test_reload_replaces_rows_and_keeps_views(spark, sf0001):
    days = read_table(spark, sf0001, "store_days")
    table = f"raw.sales_{uuid.uuid4().hex[:8]}"
    catalog.raw_reload(spark, days, table)
    catalog.view_publish(spark, {f"{table}_view": f"SELECT * FROM {table}"})
    rows = catalog.raw_reload(spark, days, table)
    assert rows == days.count()
    assert spark.table(f"{table}_view").count() == days.count()


def test_model_stages_are_sized_by_cores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        df = spark.range(50).withColumnRenamed("id", "k")
        parts = spread_by(df, "k").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert parts == spark.sparkContext.defaultParallelism * 4
