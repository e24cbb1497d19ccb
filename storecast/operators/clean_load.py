"""Sorting the store-day extract into rows that the data checks accept and rows that they would not.

Every row gets a status. Identical copies are counted before anything is shuffled and
told apart again at the end, so a row that was delivered many times costs no more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.operators.upsert import KEY, PRIORITY, STORE_DAY_COLUMNS

ACCEPTED = "accepted"


def judge_store_days(store_days: DataFrame, store_master: DataFrame) -> DataFrame:
    """All rows of the extract with a ``status``.

    unknown_store: the store is not in the store file. bad_flag: open_flag or promo is
    neither 0, 1 nor null. accepted: of the others the current row of its store and day, one
    copy of it. superseded: the rest. An older row is accepted if the newer ones are bad.
    """
    distinct = store_days.groupBy(*STORE_DAY_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    stores = store_master.select("store_id", F.lit(True).alias("known")).distinct()
    odd_flag = F.lit(False)
    for flag in ("open_flag", "promo"):
        odd_flag = odd_flag | ~F.coalesce(F.col(flag), F.lit(0)).isin(0, 1)
    fault = F.when(F.col("known").isNull(), "unknown_store").when(odd_flag, "bad_flag")
    rest = [c for c in STORE_DAY_COLUMNS if c not in (*KEY, *PRIORITY)]
    newest = Window.partitionBy(*KEY, "valid").orderBy(*(F.desc_nulls_last(c) for c in (*PRIORITY, *rest)))
    return (
        distinct.join(stores, "store_id", "left")
        .withColumn("fault", fault)
        .withColumn("valid", F.col("fault").isNull())
        .withColumn("place", F.row_number().over(newest))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            *STORE_DAY_COLUMNS,
            F.coalesce("fault", F.when((F.col("place") == 1) & (F.col("copy") == 1), ACCEPTED), F.lit("superseded")).alias("status"),
        )
    )


CLEAN_SALES_LOAD_SQL = """
WITH judged AS (
  SELECT d.*, CASE WHEN m.store_id IS NULL THEN 'unknown_store'
                   WHEN COALESCE(open_flag, 0) NOT IN (0, 1) OR COALESCE(promo, 0) NOT IN (0, 1) THEN 'bad_flag' END AS fault
  FROM store_days d LEFT JOIN (SELECT DISTINCT store_id FROM store_master) m USING (store_id)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, sale_date, fault IS NULL
                               ORDER BY extracted_at DESC, sales DESC NULLS LAST, customers DESC NULLS LAST) AS place
  FROM judged)
SELECT store_id, sale_date, extracted_at, sales, customers,
       COALESCE(fault, CASE WHEN place = 1 THEN 'accepted' ELSE 'superseded' END) AS status
FROM ranked
"""
