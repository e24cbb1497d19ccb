"""Campaigns, store hours, the clean load and the nightly revisions on small invented rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from frames import assert_same_rows
from pyspark.sql import functions as F

from storecast.operators import clean_load, revisions
from storecast.plans import jobs
from storecast.schemas import STORE_DAYS, STORE_MASTER
from storecast.sources.tables import read_table

D0 = dt.date(2022, 3, 7)  # a Monday


def store_day(store, day, sales, promo=0, open_flag=1, landed=1, customers=1):
    date = D0 + dt.timedelta(days=day)
    at = dt.datetime.combine(date + dt.timedelta(days=landed), dt.time(2))
    return (store, date.isoweekday(), date, sales, customers, open_flag, promo, "0", 0, at)


def test_one_copy_of_the_newest_valid_row_is_accepted(spark):
    stores = spark.createDataFrame([(1, "a", "a", None, None)], STORE_MASTER)
    good = store_day(1, 0, 100)
    rows = [good, good, good, store_day(1, 0, 90, landed=2, promo=2), store_day(1, 1, None, promo=None), store_day(7, 0, 5)]
    judged = clean_load.judge_store_days(spark.createDataFrame(rows, STORE_DAYS), stores)
    assert sorted((r.store_id, r.sales, r.status) for r in judged.where("sales IS NOT NULL").collect()) == [
        (1, 90, "bad_flag"), (1, 100, "accepted"), (1, 100, "superseded"), (1, 100, "superseded"), (7, 5, "unknown_store"),
    ]
    assert judged.where("sales IS NULL").first().status == "accepted"


def test_clean_load_holds_every_row_once_and_can_run_again(spark, odd):
    source = read_table(spark, odd, "store_days")
    for _ in range(2):
        both = jobs.clean_sales_load(spark, odd).drop("status")  # raises when one of the 20 checks fails
        assert_same_rows(both.select(*source.columns).toPandas(), source.toPandas())
    assert spark.table("clean_marts.fct_sales").count() == spark.table("raw.sales_clean").count()


def test_revisions_night_by_night_equal_one_run_and_never_change(spark, scratch, odd):
    days = read_table(spark, odd, "store_days")
    nights = [r[0] for r in days.select(F.to_date("extracted_at").alias("n")).distinct().orderBy("n").collect()]
    cuts = [nights[len(nights) // 4], nights[len(nights) // 4 + 1], nights[len(nights) // 2], nights[-1]]
    folder = f"{scratch}/revisions-{uuid.uuid4().hex}"
    seen: set = set()
    for until in [cuts[0], *cuts, cuts[-1]]:
        rows = {tuple(r) for r in revisions.revise_daily_sales(spark, days, folder, until).collect()}
        assert seen <= rows and all(r[1] > max(x[1] for x in seen) for r in rows - seen if seen)
        seen = rows
    whole = revisions.revise_daily_sales(spark, days, f"{scratch}/revisions-{uuid.uuid4().hex}")
    assert seen == {tuple(r) for r in whole.collect()}
