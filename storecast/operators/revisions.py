"""Daily totals as they were known after each night, kept so that any past report can be reproduced.

Two growing sets of files hold the history. ``versions`` has the row of each store and day
that a night made current; ``revisions`` has the totals of each sale date that a night
changed. A run handles all nights after the last one stored. It looks up earlier versions
only for the months that its rows fall in, and adds files without changing any.

A run's revisions are one file, which is there in full or not at all; only then do its
nights count as done. Versions left by a run that was stopped are found again in equal
form by the next one, which does no harm.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.operators.upsert import KEY, PRIORITY

VERSIONS = "store_id long, sale_date date, known_on date, sales long, customers long, sale_month string"
REVISIONS = "sale_date date, known_on date, total_sales long, total_customers long, stores_reported long"
TOTALS = {"total_sales": "sales", "total_customers": "customers", "stores_reported": "stores"}


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """What earlier runs have stored; no rows before the first."""
    try:
        rows = spark.read.schema(schema).parquet(folder)
        return rows.select(*(c.split()[0] for c in schema.split(", ")))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def night_versions(store_days: DataFrame) -> DataFrame:
    """The row of each store and day that each night made current.

    A later night's rows are newer than all before, so its greatest row is the current one.
    """
    version = F.max(F.struct(*PRIORITY)).alias("v")
    return store_days.groupBy(*KEY, F.to_date("extracted_at").alias("known_on")).agg(version).select(
        *KEY, "known_on", F.coalesce("v.sales", F.lit(0)).alias("sales"), F.coalesce("v.customers", F.lit(0)).alias("customers"),
        F.date_format("sale_date", "yyyy-MM").alias("sale_month"),
    )


def revised_totals(versions: DataFrame, earlier: DataFrame, totals: DataFrame) -> DataFrame:
    """New revisions from new ``versions``, the ``earlier`` ones of the same days, and the ``totals`` so far.

    A night changes a date's totals by what its versions differ from those they replace.
    """
    latest = earlier.groupBy(*KEY).agg(F.max(F.struct("known_on", "sales", "customers")).alias("v")).select(*KEY, "v.*")
    rows = versions.select(*KEY, "known_on", "sales", "customers", F.lit(True).alias("new"))
    rows = rows.unionByName(latest.join(versions.select(*KEY).distinct(), KEY, "left_semi").withColumn("new", F.lit(False)))
    before = Window.partitionBy(*KEY).orderBy("known_on")
    changes = rows.select(
        "sale_date", "known_on", "new",
        *((F.col(c) - F.coalesce(F.lag(c).over(before), F.lit(0))).alias(c) for c in ("sales", "customers")),
        F.lag("known_on").over(before).isNull().cast("long").alias("stores"),
    )
    nightly = changes.where("new").groupBy("sale_date", "known_on").agg(*(F.sum(c).alias(c) for c in TOTALS.values()))
    last = totals.groupBy("sale_date").agg(F.max(F.struct("known_on", *TOTALS)).alias("last"))
    so_far = Window.partitionBy("sale_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return (
        nightly.where("sales <> 0 OR customers <> 0 OR stores <> 0")
        .join(last, "sale_date", "left")
        .select(
            "sale_date", "known_on",
            *((F.sum(c).over(so_far) + F.coalesce(f"last.{total}", F.lit(0))).alias(total) for total, c in TOTALS.items()),
        )
    )


def revise_daily_sales(spark: SparkSession, store_days: DataFrame, folder: str, until: dt.date | None = None) -> DataFrame:
    """Add the revisions of all nights after the last stored one, up to ``until``; returns the whole history.

    A night is the date of ``extracted_at`` and is taken when all its rows have landed.
    Running again without new nights adds nothing.
    """
    revisions = _stored(spark, f"{folder}/revisions", REVISIONS)
    done = revisions.agg(F.max("known_on")).first()[0]
    new = store_days
    if done:
        new = new.where(F.col("extracted_at") >= F.lit(done + dt.timedelta(days=1)).cast("timestamp_ntz"))
    if until:
        new = new.where(F.col("extracted_at") < F.lit(until + dt.timedelta(days=1)).cast("timestamp_ntz"))
    run = f"run={uuid4().hex}"
    # A first load spans years; months with many rows are split over several tasks.
    night_versions(new).hint("rebalance", "sale_month").write.partitionBy("sale_month").parquet(f"{folder}/versions/{run}")
    versions = spark.read.schema(VERSIONS).parquet(f"{folder}/versions/{run}")
    months = [r[0] for r in versions.select("sale_month").distinct().collect()]  # bounded by the calendar
    if not months:
        return revisions
    earlier = spark.createDataFrame([], VERSIONS)
    if done:
        earlier = _stored(spark, f"{folder}/versions", VERSIONS).where(F.col("sale_month").isin(months) & (F.col("known_on") <= F.lit(done)))
    revised_totals(versions, earlier, revisions).coalesce(1).write.parquet(f"{folder}/revisions/{run}")
    return _stored(spark, f"{folder}/revisions", REVISIONS)


DAILY_SALES_REVISIONS_SQL = """
WITH nights AS (SELECT DISTINCT sale_date, CAST(extracted_at AS DATE) AS known_on FROM store_days),
landed AS (
  SELECT n.sale_date, n.known_on, s.store_id, s.sales, s.customers,
         row_number() OVER (PARTITION BY n.sale_date, n.known_on, s.store_id
                            ORDER BY s.extracted_at DESC, s.sales DESC NULLS LAST, s.customers DESC NULLS LAST) AS version
  FROM nights n JOIN store_days s ON s.sale_date = n.sale_date AND CAST(s.extracted_at AS DATE) <= n.known_on),
totals AS (
  SELECT sale_date, known_on, CAST(SUM(COALESCE(sales, 0)) AS BIGINT) AS total_sales,
         CAST(SUM(COALESCE(customers, 0)) AS BIGINT) AS total_customers, COUNT(*) AS stores_reported
  FROM landed WHERE version = 1 GROUP BY sale_date, known_on),
compared AS (
  SELECT *, lag(total_sales) OVER w AS s, lag(total_customers) OVER w AS c, lag(stores_reported) OVER w AS r
  FROM totals WINDOW w AS (PARTITION BY sale_date ORDER BY known_on))
SELECT sale_date, known_on, total_sales, total_customers, stores_reported
FROM compared WHERE s IS NULL OR s <> total_sales OR c <> total_customers OR r <> stores_reported
"""
