"""Reporting marts and the dashboard's headline queries.

Facts are aggregated to one row per date or per store before they meet a
dimension, so the join after the partial aggregation moves one row per key
instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.calendar import month_start
from storecast.operators.receipts import RECEIPTS_ROLLUP_BODY
from storecast.operators.star import STAR_CTES, STG_CTES, date_attributes

DAILY_SALES_COLUMNS = [
    "date_day",
    "year",
    "month",
    "day_of_week",
    "is_weekend",
    "total_sales",
    "total_customers",
    "open_stores",
    "promo_rate",
    "avg_sales_per_open_store",
]


def daily_sales(fct: DataFrame, dim_date_df: DataFrame | None = None) -> DataFrame:
    """Chain-wide totals per date.

    ``open_stores`` sums the flag as sent (a flag of 2 adds 2); the mean sales
    per open store divides the takings of rows flagged exactly 1 by that sum and
    is null when no store was open. Calendar columns come from a stored date
    dimension when given, else from the date itself.
    """
    key = "date_key" if dim_date_df is not None else "sale_date"
    per_date = fct.groupBy(key).agg(
        F.sum("sales").alias("total_sales"),
        F.sum("customers").cast("bigint").alias("total_customers"),
        F.sum("open_flag").cast("bigint").alias("open_stores"),
        F.avg("promo").alias("promo_rate"),
        F.sum(F.when(F.col("open_flag") == 1, F.col("sales")).otherwise(F.lit(0))).alias("open_sales"),
    )
    per_open = F.try_divide(
        F.col("open_sales").cast("double"), F.nullif(F.col("open_stores"), F.lit(0)).cast("double")
    )
    if dim_date_df is not None:
        dated = per_date.join(F.broadcast(dim_date_df), "date_key")
    else:
        dated = per_date.select("*", *date_attributes(F.col("sale_date")))
    return dated.select(*DAILY_SALES_COLUMNS[:-1], per_open.alias("avg_sales_per_open_store"))


STORE_SUMMARY_COLUMNS = [
    "store_key",
    "store_type",
    "assortment_name",
    "competition_distance",
    "total_sales",
    "avg_open_day_sales",
    "promo_rate",
]


def store_summary(fct: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """Per store present in both fact and dimension: totals and open-day mean."""
    per_store = fct.groupBy("store_key").agg(
        F.sum("sales").alias("total_sales"),
        F.avg(F.when(F.col("open_flag") == 1, F.col("sales").cast("double"))).alias("avg_open_day_sales"),
        F.avg("promo").alias("promo_rate"),
    )
    return per_store.join(dim_store_df, "store_key").select(*STORE_SUMMARY_COLUMNS)


def kpi(daily: DataFrame) -> DataFrame:
    """One row of headline figures over the daily report."""
    return daily.agg(
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
        F.avg(F.col("total_sales").cast("double")).alias("avg_daily_sales"),
        F.sum("total_customers").cast("bigint").alias("total_customers"),
        F.min("date_day").alias("first_day"),
        F.max("date_day").alias("last_day"),
    )


def store_count(summary: DataFrame) -> DataFrame:
    """Number of stores that have sales facts."""
    return summary.agg(F.count(F.lit(1)).cast("bigint").alias("n_stores"))


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Sales and customers per calendar month, in month order."""
    return (
        daily.groupBy(month_start(F.col("date_day")).alias("month"))
        .agg(
            F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
            F.sum("total_customers").cast("bigint").alias("total_customers"),
        )
        .orderBy("month")
    )


def scalar_attach(daily: DataFrame, dim_store_df: DataFrame) -> DataFrame:
    """Whole-table values on every daily row: store count, last day, distance to it.

    Both values are scalar subqueries, each one aggregation evaluated once.
    """
    n_stores = dim_store_df.select(F.count(F.lit(1)).cast("bigint")).scalar()
    last_day = daily.select(F.max("date_day")).scalar()
    return daily.select(
        "date_day",
        "total_sales",
        n_stores.alias("n_stores"),
        last_day.alias("last_day"),
        F.datediff(last_day, F.col("date_day")).cast("int").alias("days_before_last"),
    )


def daily_recent(daily: DataFrame, days: int = 120) -> DataFrame:
    """Daily sales on or after the latest date minus ``days`` days, in date order."""
    last_day = daily.select(F.max("date_day")).scalar()
    return (
        daily.filter(F.col("date_day") >= F.date_sub(last_day, days))
        .select("date_day", "total_sales")
        .orderBy("date_day")
    )


def top_stores(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` stores with the highest total sales; ties by store key."""
    return summary.orderBy(F.desc("total_sales"), F.asc("store_key")).limit(n)


def promo_bars(panel: DataFrame) -> DataFrame:
    """Mean open-day sales with and without promotion as two labelled rows."""
    means = panel.agg(
        F.avg(F.when(F.col("promo") == 1, F.col("sales"))).alias("promo"),
        F.avg(F.when(F.col("promo") == 0, F.col("sales"))).alias("non-promo"),
    )
    return means.unpivot([], ["promo", "non-promo"], "cohort", "avg_sales")


def panel_profile(store_days: DataFrame) -> DataFrame:
    """Integrity summary of the raw extract, with no defaults applied."""
    open1 = F.col("open_flag") == 1
    sales = F.col("sales").cast("double")
    prof = store_days.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("store_id").cast("bigint").alias("n_stores"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.avg(F.when(open1 & (F.col("promo") == 1), sales)).alias("mean_open_promo"),
        F.avg(F.when(open1 & (F.col("promo") == 0), sales)).alias("mean_open_nonpromo"),
        F.count_if((F.col("open_flag") == 0) & (F.col("sales") == 0)).cast("bigint").alias("closed_zero_rows"),
    )
    uplift = F.try_divide(F.col("mean_open_promo"), F.nullif(F.col("mean_open_nonpromo"), F.lit(0.0))) - 1
    return prof.select(
        "n_rows",
        "n_stores",
        "first_date",
        "last_date",
        "mean_open_promo",
        "mean_open_nonpromo",
        uplift.alias("raw_uplift"),
        "closed_zero_rows",
    )


def sales_quantiles_approx(fct: DataFrame, dim_store_df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of open-day sales per store format.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a format holding most of the rows is not gathered in one task.
    With ``accuracy`` a the rank error is at most n / a.
    """
    opened = fct.filter(F.col("open_flag") == 1).select("store_key", F.col("sales").cast("double").alias("sales"))
    joined = opened.join(dim_store_df.select("store_key", "store_type"), "store_key")
    return joined.groupBy("store_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_open_days"),
        F.percentile_approx("sales", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("q"),
    ).select("store_type", "n_open_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def extended_daily_sales(stg: DataFrame, receipts_rollup: DataFrame) -> DataFrame:
    """Chain daily sales from the extract for its span, then from till receipts.

    Receipt days on or before the last extract day are ignored.
    """
    last_day = stg.select(F.max("sale_date")).scalar()
    extract = stg.groupBy(F.col("sale_date").alias("date_day")).agg(
        F.sum("sales").cast("decimal(38,2)").alias("total_sales"),
        F.sum("customers").cast("bigint").alias("total_customers"),
        F.sum("open_flag").cast("bigint").alias("open_stores"),
    )
    receipts = (
        receipts_rollup.filter(F.col("sale_date") > last_day)
        .groupBy(F.col("sale_date").alias("date_day"))
        .agg(
            F.sum("sales").cast("decimal(38,2)").alias("total_sales"),
            F.sum("customers").cast("bigint").alias("total_customers"),
            F.count(F.lit(1)).cast("bigint").alias("open_stores"),
        )
    )
    cols = ["date_day", "source", "total_sales", "total_customers", "open_stores"]
    return extract.withColumn("source", F.lit("extract")).select(*cols).unionByName(
        receipts.withColumn("source", F.lit("receipts")).select(*cols)
    )


def window_last_rows(df: DataFrame, order_col: str, n: int, keys: list[str] | None = None) -> DataFrame:
    """The last ``n`` rows by ``order_col`` within each key group."""
    w = Window.partitionBy(*(keys or [])).orderBy(F.desc(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def daily_sales_sql(schema: str = "") -> str:
    """``daily_sales`` as SQL over fct_sales and dim_date; facts are summed by day before the join."""
    return f"""
WITH days AS (
  SELECT date_key, SUM(sales) AS takings, SUM(sales) FILTER (WHERE open_flag = 1) AS open_takings,
         CAST(SUM(customers) AS BIGINT) AS visitors, CAST(SUM(open_flag) AS BIGINT) AS opened,
         AVG(CAST(promo AS DOUBLE)) AS promo_share
  FROM {schema}fct_sales GROUP BY date_key
)
SELECT date_day, year, month, day_of_week, is_weekend, takings AS total_sales, visitors AS total_customers,
       opened AS open_stores, promo_share AS promo_rate,
       CAST(COALESCE(open_takings, 0) AS DOUBLE) / NULLIF(opened, 0) AS avg_sales_per_open_store
FROM {schema}dim_date JOIN days USING (date_key)
"""


def store_summary_sql(schema: str = "") -> str:
    """``store_summary`` as SQL over fct_sales and dim_store; facts are summed by store before the join."""
    return f"""
WITH stores AS (
  SELECT store_key, SUM(sales) AS total_sales, AVG(CAST(promo AS DOUBLE)) AS promo_rate,
         AVG(CAST(sales AS DOUBLE)) FILTER (WHERE open_flag = 1) AS avg_open_day_sales
  FROM {schema}fct_sales GROUP BY store_key
)
SELECT store_key, store_type, assortment_name, competition_distance, total_sales, avg_open_day_sales, promo_rate
FROM {schema}dim_store JOIN stores USING (store_key)
"""


# Reference SQL of the reports over the source tables.
REPORT_CTES = f"""{STAR_CTES},
daily_sales AS ({daily_sales_sql()}),
store_summary AS ({store_summary_sql()})
"""

DAILY_SALES_SQL = f"WITH {REPORT_CTES} SELECT * FROM daily_sales"
STORE_SUMMARY_SQL = f"WITH {REPORT_CTES} SELECT * FROM store_summary"

KPI_SQL = f"""
WITH {REPORT_CTES}
SELECT SUM(total_sales) AS total_sales, AVG(CAST(total_sales AS DOUBLE)) AS avg_daily_sales,
       CAST(SUM(total_customers) AS BIGINT) AS total_customers,
       MIN(date_day) AS first_day, MAX(date_day) AS last_day
FROM daily_sales
"""

STORE_COUNT_SQL = f"WITH {REPORT_CTES} SELECT COUNT(*) AS n_stores FROM store_summary"

MONTHLY_SALES_SQL = f"""
WITH {REPORT_CTES}
SELECT CAST(date_trunc('month', date_day) AS DATE) AS month,
       SUM(total_sales) AS total_sales, CAST(SUM(total_customers) AS BIGINT) AS total_customers
FROM daily_sales GROUP BY 1 ORDER BY 1
"""

DAILY_RECENT_SQL = f"""
WITH {REPORT_CTES}
SELECT date_day, total_sales FROM daily_sales
WHERE date_day >= (SELECT MAX(date_day) - INTERVAL 120 DAY FROM daily_sales)
ORDER BY date_day
"""

TOP_STORES_SQL = f"""
WITH {REPORT_CTES}
SELECT * FROM store_summary ORDER BY total_sales DESC, store_key ASC LIMIT 20
"""

SCALAR_ATTACH_SQL = f"""
WITH {REPORT_CTES}
SELECT date_day, total_sales,
       (SELECT COUNT(*) FROM dim_store) AS n_stores,
       (SELECT MAX(date_day) FROM daily_sales) AS last_day,
       CAST(date_diff('day', date_day, (SELECT MAX(date_day) FROM daily_sales)) AS INTEGER) AS days_before_last
FROM daily_sales
"""

PROMO_BARS_SQL = f"""
WITH {STAR_CTES},
panel AS (SELECT f.store_key, d.day_of_week, CAST(f.sales AS DOUBLE) AS sales, f.promo
          FROM fct_sales f JOIN dim_date d USING (date_key) WHERE f.open_flag = 1)
SELECT 'promo' AS cohort, AVG(CASE WHEN promo = 1 THEN sales END) AS avg_sales FROM panel
UNION ALL
SELECT 'non-promo' AS cohort, AVG(CASE WHEN promo = 0 THEN sales END) AS avg_sales FROM panel
"""

PANEL_PROFILE_SQL = """
WITH p AS (
  SELECT COUNT(*) AS n_rows, COUNT(DISTINCT store_id) AS n_stores,
         MIN(sale_date) AS first_date, MAX(sale_date) AS last_date,
         AVG(CASE WHEN open_flag = 1 AND promo = 1 THEN CAST(sales AS DOUBLE) END) AS mean_open_promo,
         AVG(CASE WHEN open_flag = 1 AND promo = 0 THEN CAST(sales AS DOUBLE) END) AS mean_open_nonpromo,
         COUNT(*) FILTER (WHERE open_flag = 0 AND sales = 0) AS closed_zero_rows
  FROM store_days)
SELECT n_rows, n_stores, first_date, last_date, mean_open_promo, mean_open_nonpromo,
       mean_open_promo / NULLIF(mean_open_nonpromo, 0) - 1 AS raw_uplift, closed_zero_rows
FROM p
"""


EXTENDED_DAILY_SALES_SQL = f"""
WITH {STG_CTES},
rollup AS ({RECEIPTS_ROLLUP_BODY}),
last AS (SELECT MAX(sale_date) AS last_day FROM store_days)
SELECT sale_date AS date_day, 'extract' AS source, SUM(sales) AS total_sales,
       CAST(SUM(customers) AS BIGINT) AS total_customers, CAST(SUM(open_flag) AS BIGINT) AS open_stores
FROM stg_sales GROUP BY sale_date
UNION ALL
SELECT sale_date, 'receipts', SUM(sales), CAST(SUM(customers) AS BIGINT), COUNT(*)
FROM rollup WHERE sale_date > (SELECT last_day FROM last) GROUP BY sale_date
"""
