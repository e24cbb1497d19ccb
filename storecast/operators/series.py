"""Daily sales series: one row per series key and date.

A series is keyed by ``keys`` (``segment`` = 'total' for the chain, or
``store_key`` for every store's own series). All downstream features, backtests
and forecasts take the same keys, so one job covers one series or thousands.
Series rows are built by aggregation, so their size is bounded by keys x days,
however many store-day rows feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.calendar import weekday0
from storecast.operators.star import STAR_CTES, STG_CTES

CHAIN = "total"
SERIES_COLUMNS = ["date", "sales", "promo_rate", "open_stores"]


def daily_series(stg: DataFrame, segment: str = CHAIN) -> DataFrame:
    """Chain-total series from staged store-day rows.

    promo_rate divides the day's promotion flags by the number of distinct
    stores anywhere in the input (at least 1).
    """
    n_stores = stg.select(F.greatest(F.count_distinct("store_key"), F.lit(1))).scalar()
    per_day = stg.groupBy(F.col("sale_date").alias("date")).agg(
        F.sum("sales").cast("double").alias("sales"),
        F.sum("promo").alias("promo_sum"),
        F.sum("open_flag").cast("bigint").alias("open_stores"),
    )
    return per_day.select(
        F.lit(segment).alias("segment"),
        "date",
        "sales",
        (F.col("promo_sum") / n_stores).alias("promo_rate"),
        "open_stores",
    )


def daily_series_marts(
    fct: DataFrame, dim_date_df: DataFrame | None, dim_store_df: DataFrame, segment: str = CHAIN
) -> DataFrame:
    """Chain-total series from the star schema; promo_rate over the store dimension's rows.

    Dates come from a stored date dimension when given, else from the facts'
    own sale dates (the same set).
    """
    n_stores = dim_store_df.select(F.greatest(F.count(F.lit(1)), F.lit(1))).scalar()
    key = "date_key" if dim_date_df is not None else "sale_date"
    per_key = fct.groupBy(key).agg(
        F.sum("sales").cast("double").alias("sales"),
        F.sum("promo").alias("promo_sum"),
        F.sum("open_flag").cast("bigint").alias("open_stores"),
    )
    if dim_date_df is not None:
        dated = per_key.join(F.broadcast(dim_date_df.select("date_key", "date_day")), "date_key")
    else:
        dated = per_key.withColumnRenamed("sale_date", "date_day")
    return dated.select(
        F.lit(segment).alias("segment"),
        F.col("date_day").alias("date"),
        "sales",
        (F.col("promo_sum") / n_stores).alias("promo_rate"),
        "open_stores",
    )


def store_daily_series(stg: DataFrame) -> DataFrame:
    """Every store's own series: summed sales, mean promotion, summed open flags.

    Only the dates a store reported appear; lags over it count rows.
    """
    return stg.groupBy("store_key", F.col("sale_date").alias("date")).agg(
        F.sum("sales").cast("double").alias("sales"),
        F.avg("promo").alias("promo_rate"),
        F.sum("open_flag").cast("bigint").alias("open_stores"),
    )


def weekday_profile(series: DataFrame, keys: list[str]) -> DataFrame:
    """Mean promo_rate and open_stores per weekday (0 = Monday) of each series."""
    return series.groupBy(*keys, weekday0(F.col("date")).alias("dow")).agg(
        F.avg("promo_rate").alias("promo_rate"),
        F.avg(F.col("open_stores").cast("double")).alias("open_stores"),
    )


def future_calendar(series: DataFrame, keys: list[str], horizon: int = 42) -> DataFrame:
    """The next ``horizon`` dates of each series with its weekday profile values.

    A weekday the series never had gets 0.0 for both values.
    """
    last = series.groupBy(*keys).agg(F.max("date").alias("last_date"))
    steps = last.select(*keys, "last_date", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    cal = steps.select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_date", F.col("step")).alias("forecast_date"),
    ).withColumn("dow", weekday0(F.col("forecast_date")))
    profile = weekday_profile(series, keys)
    return cal.join(profile, [*keys, "dow"], "left").select(
        *keys,
        "step",
        "forecast_date",
        "dow",
        F.coalesce(F.col("promo_rate"), F.lit(0.0)).alias("promo_rate"),
        F.coalesce(F.col("open_stores"), F.lit(0.0)).alias("open_stores"),
    )


DAILY_SERIES_SQL = f"""
WITH {STG_CTES}
SELECT sale_date AS date, CAST(SUM(sales) AS DOUBLE) AS sales,
       SUM(promo) / GREATEST((SELECT COUNT(DISTINCT store_key) FROM stg_sales), 1) AS promo_rate,
       CAST(SUM(open_flag) AS BIGINT) AS open_stores
FROM stg_sales GROUP BY sale_date
"""

DAILY_SERIES_MARTS_BODY = """
SELECT d.date_day AS date, CAST(SUM(f.sales) AS DOUBLE) AS sales,
       SUM(f.promo) / GREATEST((SELECT COUNT(*) FROM dim_store), 1) AS promo_rate,
       CAST(SUM(f.open_flag) AS BIGINT) AS open_stores
FROM fct_sales f JOIN dim_date d USING (date_key)
GROUP BY d.date_day
"""

SERIES_CTES = f"""{STAR_CTES},
series AS ({DAILY_SERIES_MARTS_BODY})
"""

DAILY_SERIES_MARTS_SQL = f"WITH {SERIES_CTES} SELECT * FROM series"

WEEKDAY_PROFILE_SQL = f"""
WITH {SERIES_CTES}
SELECT CAST(isodow(date) - 1 AS INTEGER) AS dow, AVG(promo_rate) AS promo_rate,
       AVG(CAST(open_stores AS DOUBLE)) AS open_stores
FROM series GROUP BY 1
"""

FUTURE_CALENDAR_SQL = f"""
WITH {SERIES_CTES},
profile AS (SELECT CAST(isodow(date) - 1 AS INTEGER) AS dow, AVG(promo_rate) AS promo_rate,
                   AVG(CAST(open_stores AS DOUBLE)) AS open_stores FROM series GROUP BY 1),
steps AS (SELECT CAST(s AS INTEGER) AS step,
                 CAST((SELECT MAX(date) FROM series) + CAST(s AS INTEGER) AS DATE) AS forecast_date
          FROM range(1, 43) t(s))
SELECT s.step, s.forecast_date, CAST(isodow(s.forecast_date) - 1 AS INTEGER) AS dow,
       COALESCE(p.promo_rate, 0.0) AS promo_rate, COALESCE(p.open_stores, 0.0) AS open_stores
FROM steps s LEFT JOIN profile p ON p.dow = CAST(isodow(s.forecast_date) - 1 AS INTEGER)
"""

HISTORY_TAIL_SQL = f"""
WITH {SERIES_CTES}
SELECT date, sales FROM series ORDER BY date DESC LIMIT 120
"""
