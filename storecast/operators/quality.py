"""The 20 data checks on the staging and star tables.

Each check selects offending values; a check passes when there are none.
Rows are counted per value of each checked column (null included as a value), each
column in a scan of its own. Null counts, repeated values, values outside an
allowed set and child keys without a parent are all read off these profiles. Low-cardinality columns (flags, codes, store
and date keys) collapse in the map-side partial aggregation; a key that must be
unique costs one shuffle of its distinct values, which uniqueness needs anyway.
No check pulls rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.session import materialize

ASSORTMENT_NAMES = ["basic", "extra", "extended", "unknown"]

NOT_NULL_USES = [
    ("stg_sales", "store_key"),
    ("stg_sales", "sale_date"),
    ("stg_store", "store_key"),
    ("dim_store", "store_key"),
    ("dim_date", "date_key"),
    ("fct_sales", "sales_key"),
    ("fct_sales", "store_key"),
    ("fct_sales", "date_key"),
    ("fct_sales", "sales"),
]
UNIQUE_USES = [
    ("stg_store", "store_key"),
    ("dim_store", "store_key"),
    ("dim_date", "date_key"),
    ("fct_sales", "sales_key"),
]
ACCEPTED_USES = [
    ("stg_store", "assortment_name", ASSORTMENT_NAMES),
    ("dim_store", "assortment_name", ASSORTMENT_NAMES),
    ("dim_date", "day_of_week", [1, 2, 3, 4, 5, 6, 7]),
    ("fct_sales", "open_flag", [0, 1]),
    ("fct_sales", "promo", [0, 1]),
]
RELATIONSHIP_USES = [
    ("fct_sales", "store_key", "dim_store", "store_key"),
    ("fct_sales", "date_key", "dim_date", "date_key"),
]


def _columns(pairs: list[tuple[str, str]]) -> dict[str, list[str]]:
    """Per table, the columns of ``pairs`` in first-seen order."""
    cols: dict[str, list[str]] = {}
    for table, col in pairs:
        cols.setdefault(table, [])
        if col not in cols[table]:
            cols[table].append(col)
    return cols


NOT_NULL_COLUMNS = [(t, c) for t, c in NOT_NULL_USES]
UNIQUE_COLUMNS = [(t, c) for t, c in UNIQUE_USES]
ACCEPTED_COLUMNS = [(t, c) for t, c, _ in ACCEPTED_USES]
RELATIONSHIP_COLUMNS = [(t, c) for t, c, _, _ in RELATIONSHIP_USES] + [(p, f) for _, _, p, f in RELATIONSHIP_USES]
ALL_COLUMNS = NOT_NULL_COLUMNS + UNIQUE_COLUMNS + ACCEPTED_COLUMNS + RELATIONSHIP_COLUMNS


def column_profile(df: DataFrame, table: str, columns: list[str], null_only: set) -> DataFrame:
    """Rows per (column, value) of ``df`` over ``columns``; null is a value.

    Each column is grouped by itself, as the number or text it is, from a scan of that
    column alone. Those in ``null_only`` are not grouped: one aggregate counts all their nulls.
    """
    name = {c: F.lit(c).alias("column_name") for c in columns}
    counted = [c for c in columns if (table, c) in null_only]
    frames = [
        df.groupBy(c).agg(F.count(F.lit(1)).alias("rows")).select(name[c], F.col(c).cast("string").alias("value"), "rows")
        for c in columns
        if c not in counted
    ]
    if counted:
        nulls = df.agg(*(F.count_if(F.col(c).isNull()).alias(c) for c in counted))
        rows = F.explode(F.array(*(F.struct(name[c], F.lit(None).cast("string").alias("value"), F.col(c).alias("rows")) for c in counted)))
        frames.append(nulls.select(rows.alias("r")).select("r.*").where("rows > 0"))
    return reduce(DataFrame.unionByName, frames).withColumn("table_name", F.lit(table))


def profiles(tables: dict[str, DataFrame], pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Profiles of the (table, column) ``pairs``; of columns read only for null counts, their nulls."""
    pairs = pairs if pairs is not None else ALL_COLUMNS
    valued = set(pairs) - set(NOT_NULL_COLUMNS) | (set(pairs) & set(UNIQUE_COLUMNS + ACCEPTED_COLUMNS + RELATIONSHIP_COLUMNS))
    null_only = set(pairs) - valued
    frames = [column_profile(tables[t], t, cols, null_only) for t, cols in _columns(pairs).items()]
    whole = reduce(lambda a, b: a.unionByName(b), frames)
    # Keep what a check can use: null counts, every value of a coded column or a
    # key column (bounded by the codes, stores and days), and only repeated
    # values of a column that must be unique. The profile stays small whatever
    # the fact table's size.
    kept_whole = [(t, c) for t, c in set(pairs) & set(ACCEPTED_COLUMNS + RELATIONSHIP_COLUMNS)]
    keep = F.col("value").isNull() | (F.col("rows") > 1)
    for t, c in kept_whole:
        keep = keep | ((F.col("table_name") == t) & (F.col("column_name") == c))
    return whole.filter(keep)


def _uses(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


class CheckFailed(RuntimeError):
    """Raised when a data check finds offending rows."""


def check_not_null(tables: dict[str, DataFrame], prof: DataFrame | None = None) -> DataFrame:
    """One row per use: the number of null rows and whether it is zero."""
    prof = prof if prof is not None else profiles(tables, NOT_NULL_COLUMNS)
    spark = prof.sparkSession
    uses = _uses(spark, NOT_NULL_USES, "table_name string, column_name string")
    nulls = prof.filter(F.col("value").isNull()).select("table_name", "column_name", F.col("rows").alias("null_rows"))
    return (
        uses.join(nulls, ["table_name", "column_name"], "left")
        .select("table_name", "column_name", F.coalesce("null_rows", F.lit(0).cast("bigint")).alias("null_rows"))
        .withColumn("passed", F.col("null_rows") == 0)
    )


def check_unique(tables: dict[str, DataFrame], prof: DataFrame | None = None) -> DataFrame:
    """One row per non-null value occurring more than once in a unique column."""
    prof = prof if prof is not None else profiles(tables, UNIQUE_COLUMNS)
    uses = _uses(prof.sparkSession, UNIQUE_USES, "table_name string, column_name string")
    return (
        prof.filter(F.col("value").isNotNull() & (F.col("rows") > 1))
        .join(F.broadcast(uses), ["table_name", "column_name"])
        .select("table_name", "column_name", "value", F.col("rows").alias("occurrences"))
    )


def check_accepted_values(tables: dict[str, DataFrame], prof: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null value outside a column's allowed set."""
    prof = prof if prof is not None else profiles(tables, ACCEPTED_COLUMNS)
    allowed = _uses(
        prof.sparkSession,
        [(t, c, str(v)) for t, c, values in ACCEPTED_USES for v in values],
        "table_name string, column_name string, value string",
    )
    checked = _uses(prof.sparkSession, [(t, c) for t, c, _ in ACCEPTED_USES], "table_name string, column_name string")
    return (
        prof.filter(F.col("value").isNotNull())
        .join(F.broadcast(checked), ["table_name", "column_name"])
        .join(F.broadcast(allowed), ["table_name", "column_name", "value"], "left_anti")
        .select("table_name", "column_name", "value", "rows")
    )


def check_relationships(tables: dict[str, DataFrame], prof: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-null child key without a parent row."""
    prof = prof if prof is not None else profiles(tables, RELATIONSHIP_COLUMNS)
    frames = []
    for child, col, parent, field in RELATIONSHIP_USES:
        keys = prof.filter((F.col("table_name") == child) & (F.col("column_name") == col) & F.col("value").isNotNull())
        parents = prof.filter(
            (F.col("table_name") == parent) & (F.col("column_name") == field) & F.col("value").isNotNull()
        ).select("value")
        frames.append(keys.join(parents, "value", "left_anti").select("table_name", "column_name", "value", "rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def quality_suite(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """All 20 checks: one row per (table, column, check) with failures and verdict.

    The profiles are computed once and stored in the checkpoint folder; all 20 checks read that small result.
    """
    prof = materialize(profiles(tables))
    nn = check_not_null(tables, prof).select(
        "table_name", "column_name", F.lit("not_null").alias("check_name"), F.col("null_rows").alias("failures")
    )
    found = (
        check_unique(tables, prof)
        .select("table_name", "column_name", F.lit("unique").alias("check_name"), F.lit(1).cast("bigint").alias("n"))
        .unionByName(
            check_accepted_values(tables, prof).select(
                "table_name", "column_name", F.lit("accepted_values").alias("check_name"), F.lit(1).cast("bigint").alias("n")
            )
        )
        .unionByName(
            check_relationships(tables, prof).select(
                "table_name", "column_name", F.lit("relationships").alias("check_name"), F.col("rows").alias("n")
            )
        )
        .groupBy("table_name", "column_name", "check_name")
        .agg(F.sum("n").cast("bigint").alias("failures"))
    )
    spec = spark.createDataFrame(
        [(t, c, "unique") for t, c in UNIQUE_USES]
        + [(t, c, "accepted_values") for t, c, _ in ACCEPTED_USES]
        + [(t, c, "relationships") for t, c, _, _ in RELATIONSHIP_USES],
        "table_name string, column_name string, check_name string",
    )
    grouped = spec.join(found, ["table_name", "column_name", "check_name"], "left").select(
        "table_name", "column_name", "check_name", F.coalesce(F.col("failures"), F.lit(0).cast("bigint")).alias("failures")
    )
    return nn.unionByName(grouped).withColumn("passed", F.col("failures") == 0)


def raise_on_failure(suite_rows: list) -> None:
    """Raise :class:`CheckFailed` naming every failed check."""
    failed = [f"{r['table_name']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in suite_rows if not r["passed"]]
    if failed:
        raise CheckFailed("data checks failed: " + "; ".join(failed))
