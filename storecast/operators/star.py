"""Star schema: store and date dimensions, the sales fact and their joins.

The date dimension has one row per observed day, so its size is bounded by the
calendar span rather than by the data volume; it is broadcast into fact joins.
The store dimension grows with the chain and is left to adaptive execution,
which broadcasts it only when its measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.calendar import date_key, iso_weekday, school_holiday_rule
from storecast.operators.staging import STG_SALES_SQL, STG_STORE_SQL

DIM_STORE_COLUMNS = ["store_key", "store_type", "assortment", "assortment_name", "competition_distance"]


def dim_store(stg_store: DataFrame) -> DataFrame:
    """The five staged store columns, one row per staged row (no deduplication)."""
    return stg_store.select(*DIM_STORE_COLUMNS)


def date_attributes(d: F.Column) -> list[F.Column]:
    """The date dimension's columns for a date column: key, ISO weekday, names,
    calendar parts, ISO week and weekend flag."""
    return [
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        iso_weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def dim_date(store_days: DataFrame) -> DataFrame:
    """One row per distinct sale date with its calendar attributes."""
    days = store_days.select(F.col("sale_date").alias("date_day")).distinct()
    return days.select(*date_attributes(F.col("date_day")))


def fct_sales(stg_sales: DataFrame) -> DataFrame:
    """One row per staged store-day with a 64-bit surrogate key and a date key."""
    dk = date_key(F.col("sale_date"))
    return stg_sales.select(
        (F.col("store_key").cast("bigint") * F.lit(100000000).cast("bigint") + dk.cast("bigint")).alias(
            "sales_key"
        ),
        F.col("store_key"),
        dk.alias("date_key"),
        "sale_date",
        "sales",
        "customers",
        "open_flag",
        "promo",
        "state_holiday",
        "school_holiday",
    )


def fact_date_join(fct: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Calendar attributes on every fact row (inner join on date_key)."""
    return fct.join(F.broadcast(dim_date_df), "date_key").select(
        "sales_key",
        "store_key",
        "date_key",
        "sales",
        "open_flag",
        "promo",
        "date_day",
        "year",
        "month",
        "day_of_week",
        "is_weekend",
    )


def fact_store_join(fct: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """Store attributes on fact rows; orphan facts and factless stores drop out."""
    return fct.join(dim_store_df, "store_key").select(
        "sales_key",
        "store_key",
        "sale_date",
        "sales",
        "open_flag",
        "promo",
        "store_type",
        "assortment_name",
        "competition_distance",
    )


def open_day_panel(fct: DataFrame, dim_date_df: DataFrame | None = None) -> DataFrame:
    """Experiment panel: open store-days (flag exactly 1) with ISO weekday.

    The weekday comes from a stored date dimension when one is given, else it
    is computed from the sale date (the dimension's attributes are functions of
    the date), which spares a second scan of the facts.
    """
    opened = fct.filter(F.col("open_flag") == 1)
    if dim_date_df is not None:
        opened = opened.join(F.broadcast(dim_date_df.select("date_key", "day_of_week")), "date_key")
    else:
        opened = opened.withColumn("day_of_week", iso_weekday(F.col("sale_date")))
    return opened.select("store_key", "day_of_week", F.col("sales").cast("double").alias("sales"), "promo")


MODEL_INPUTS = ["store_id", "day_of_week", "sales", "open_flag", "promo"]


def complete_cases(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows that lack any model input; NaN counts as missing."""
    cols = columns or MODEL_INPUTS
    keep = F.lit(True)
    for c in cols:
        col = F.col(c)
        missing = col.isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            missing = missing | F.isnan(col)
        keep = keep & ~missing
    return df.filter(keep)


def holiday_calendar(store_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday code by date (else '0'), closure flag and the school-holiday rule."""
    cal = holidays.select(F.col("holiday_date").alias("sale_date"), F.col("code").alias("holiday_code"))
    code = F.coalesce(F.col("holiday_code"), F.lit("0"))
    return (
        store_days.select("store_id", "sale_date", "state_holiday")
        .join(F.broadcast(cal), "sale_date", "left")
        .select(
            "store_id",
            "sale_date",
            "state_holiday",
            code.alias("holiday_code"),
            (code != F.lit("0")).alias("holiday_closed"),
            school_holiday_rule(F.col("sale_date")).alias("school_holiday_cal"),
        )
    )


GRID_COLUMNS = [
    "store_key",
    "sale_date",
    "sales",
    "customers",
    "open_flag",
    "promo",
    "state_holiday",
    "school_holiday",
]


def store_day_grid(stores: DataFrame, stg: DataFrame) -> DataFrame:
    """Every store of ``stores`` on every day of the extract span.

    Reported store-days pass through unchanged (``filled`` false); a missing
    store-day becomes one closed zero row (``filled`` true). Rows of stores that
    ``stores`` lacks pass through too.
    """
    # The extract span as one scalar subquery: a single pass for both ends.
    span = stg.select(F.struct(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))).scalar()
    grid = stores.select(
        F.col("store_id").cast("bigint").alias("store_key"),
        F.explode(F.sequence(span.getField("lo"), span.getField("hi"))).alias("sale_date"),
    )
    missing = grid.join(stg.select("store_key", "sale_date"), ["store_key", "sale_date"], "left_anti")
    filler = missing.select(
        "store_key",
        "sale_date",
        F.lit(0).cast("decimal(18,2)").alias("sales"),
        F.lit(0).cast("int").alias("customers"),
        F.lit(0).cast("int").alias("open_flag"),
        F.lit(0).cast("int").alias("promo"),
        F.lit("0").alias("state_holiday"),
        F.lit(0).cast("int").alias("school_holiday"),
        F.lit(True).alias("filled"),
    )
    reported = stg.select(*GRID_COLUMNS, F.lit(False).alias("filled"))
    return reported.unionByName(filler)


# Reference SQL of the dimensional models over the source tables.
STG_CTES = f"stg_sales AS ({STG_SALES_SQL}), stg_store AS ({STG_STORE_SQL})"

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date_day,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       dayname(d) AS day_name,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%b') AS month_name,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT sale_date AS d FROM store_days)
"""

FCT_SALES_BODY = """
SELECT CAST(store_key AS BIGINT) * 100000000
         + (year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date)) AS sales_key,
       store_key,
       CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
       sale_date, sales, customers, open_flag, promo, state_holiday, school_holiday
FROM stg_sales
"""

FCT_SALES_SQL = f"WITH {STG_CTES} {FCT_SALES_BODY}"

DIM_STORE_SQL = f"""
WITH {STG_CTES}
SELECT store_key, store_type, assortment, assortment_name, competition_distance FROM stg_store
"""

STAR_CTES = f"""{STG_CTES},
dim_store AS (SELECT store_key, store_type, assortment, assortment_name, competition_distance FROM stg_store),
dim_date AS ({DIM_DATE_SQL}),
fct_sales AS ({FCT_SALES_BODY})
"""

FACT_DATE_JOIN_SQL = f"""
WITH {STAR_CTES}
SELECT f.sales_key, f.store_key, f.date_key, f.sales, f.open_flag, f.promo,
       d.date_day, d.year, d.month, d.day_of_week, d.is_weekend
FROM fct_sales f JOIN dim_date d USING (date_key)
"""

FACT_STORE_JOIN_SQL = f"""
WITH {STAR_CTES}
SELECT f.sales_key, f.store_key, f.sale_date, f.sales, f.open_flag, f.promo,
       s.store_type, s.assortment_name, s.competition_distance
FROM fct_sales f JOIN dim_store s USING (store_key)
"""

OPEN_DAY_PANEL_SQL = f"""
WITH {STAR_CTES}
SELECT f.store_key, d.day_of_week, CAST(f.sales AS DOUBLE) AS sales, f.promo
FROM fct_sales f JOIN dim_date d USING (date_key)
WHERE f.open_flag = 1
"""

COMPLETE_CASES_SQL = """
SELECT * FROM store_days
WHERE store_id IS NOT NULL AND day_of_week IS NOT NULL AND sales IS NOT NULL
  AND open_flag IS NOT NULL AND promo IS NOT NULL
"""

HOLIDAY_CALENDAR_SQL = """
SELECT s.store_id, s.sale_date, s.state_holiday,
       COALESCE(h.code, '0') AS holiday_code,
       COALESCE(h.code, '0') <> '0' AS holiday_closed,
       CAST(CASE WHEN month(s.sale_date) IN (7, 8) THEN 1
                 WHEN month(s.sale_date) = 12 AND day(s.sale_date) >= 20 THEN 1
                 WHEN month(s.sale_date) = 1 AND day(s.sale_date) <= 6 THEN 1
                 ELSE 0 END AS INTEGER) AS school_holiday_cal
FROM store_days s LEFT JOIN public_holidays h ON h.holiday_date = s.sale_date
"""

STORE_DAY_GRID_SQL = f"""
WITH {STG_CTES},
span AS (SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM store_days),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span),
grid AS (SELECT m.store_id AS store_key, d.sale_date FROM store_master m, days d)
SELECT store_key, sale_date, sales, customers, open_flag, promo, state_holiday, school_holiday,
       false AS filled
FROM stg_sales
UNION ALL
SELECT g.store_key, g.sale_date, CAST(0 AS DECIMAL(18,2)), 0, 0, 0, '0', 0, true
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM stg_sales s WHERE s.store_key = g.store_key AND s.sale_date = g.sale_date)
"""
