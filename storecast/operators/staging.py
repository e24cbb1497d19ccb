"""Staging: typed, defaulted copies of the landed store-day and store rows.

Nothing is deduplicated or range-checked here; repeated and odd rows are kept so
that the data checks downstream can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSORTMENT_NAMES = {"a": "basic", "b": "extra", "c": "extended"}  # code -> name


def stg_sales(store_days: DataFrame) -> DataFrame:
    """One row per store-day row: store_key, cast measures, nulls defaulted.

    Missing sales, customers, flags and school holiday become 0, a missing
    holiday code becomes '0'. ``day_of_week`` is carried as sent.
    """
    zero = F.lit(0)
    return store_days.select(
        F.col("store_id").cast("bigint").alias("store_key"),
        F.col("sale_date"),
        F.col("day_of_week").cast("int"),
        F.coalesce(F.col("sales"), zero).cast("decimal(18,2)").alias("sales"),
        F.coalesce(F.col("customers"), zero).cast("int").alias("customers"),
        F.coalesce(F.col("open_flag"), zero).cast("int").alias("open_flag"),
        F.coalesce(F.col("promo"), zero).cast("int").alias("promo"),
        F.coalesce(F.col("state_holiday"), F.lit("0")).alias("state_holiday"),
        F.coalesce(F.col("school_holiday"), zero).cast("int").alias("school_holiday"),
    )


def assortment_name(code) -> F.Column:
    """Decode an assortment code exactly as sent; anything else is 'unknown'."""
    expr = None
    for key, name in ASSORTMENT_NAMES.items():
        match = code == F.lit(key)
        expr = F.when(match, name) if expr is None else expr.when(match, name)
    return expr.otherwise("unknown")


def stg_store(store_master: DataFrame) -> DataFrame:
    """One row per store row: store_key, codes as sent, decoded assortment."""
    return store_master.select(
        F.col("store_id").cast("bigint").alias("store_key"),
        F.col("store_type"),
        F.col("assortment"),
        assortment_name(F.col("assortment")).alias("assortment_name"),
        F.col("competition_distance").cast("double"),
    )


# SQL of the two staging models over a source table: the staging views of the
# warehouse, and the reference the other models' SQL builds on.
STG_SALES_TEMPLATE = """
SELECT store_id AS store_key, sale_date, day_of_week,
       CAST(COALESCE(sales, 0) AS DECIMAL(18,2)) AS sales,
       CAST(COALESCE(customers, 0) AS INTEGER) AS customers,
       CAST(COALESCE(open_flag, 0) AS INTEGER) AS open_flag,
       CAST(COALESCE(promo, 0) AS INTEGER) AS promo,
       COALESCE(state_holiday, '0') AS state_holiday,
       CAST(COALESCE(school_holiday, 0) AS INTEGER) AS school_holiday
FROM {source}
"""

STG_STORE_TEMPLATE = """
SELECT store_id AS store_key, store_type, assortment,
       CASE assortment WHEN 'a' THEN 'basic' WHEN 'b' THEN 'extra'
                       WHEN 'c' THEN 'extended' ELSE 'unknown' END AS assortment_name,
       competition_distance
FROM {source}
"""

STG_SALES_SQL = STG_SALES_TEMPLATE.format(source="store_days")
STG_STORE_SQL = STG_STORE_TEMPLATE.format(source="store_master")
