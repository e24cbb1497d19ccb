"""How each night's extract differs from recent nights, from a stored summary of every night.

A summary has counts and two mergeable sketches per column: one for distinct values and one
for the distribution. Comparing a night with the same weekday of the four weeks before
merges four summaries, however many rows those nights had.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from storecast.operators.upsert import STORE_DAY_COLUMNS

COLUMNS = [c for c in STORE_DAY_COLUMNS if c not in ("sale_date", "extracted_at")]
TEXT_COLUMNS = ["state_holiday"]
#: Nights before a night that it is compared with.
BASELINE = (7, 14, 21, 28)
#: Size of the sketches: distinct counts within about 2% and ranks within about 0.3%.
DISTINCT_BITS, RANK_SIZE = 13, 1000
#: Quantiles by which a distribution is compared.
POINTS = 200
SUMMARY = "night date, column_name string, n_rows long, n_nulls long, distinct binary, ranks binary"


def summarize_nights(store_days: DataFrame) -> DataFrame:
    """One row per night and column: rows, nulls, and the sketches; text has no distribution."""
    parts = []
    for c in COLUMNS:
        ranks = F.lit(None).cast("binary") if c in TEXT_COLUMNS else F.kll_sketch_agg_bigint(F.col(c).cast("long"), F.lit(RANK_SIZE))
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(c).isNull()).alias("n_nulls"),
                F.hll_sketch_agg(F.col(c) if c in TEXT_COLUMNS else F.col(c).cast("long"), DISTINCT_BITS).alias("distinct"), ranks.alias("ranks"),
            )
        )
    nights = store_days.groupBy(F.to_date("extracted_at").alias("night")).agg(F.array(*parts).alias("columns"))
    return nights.select("night", F.explode("columns").alias("c")).select("night", "c.*")


@F.arrow_udf(DoubleType())
def largest_gap(one: pa.Array, other: pa.Array) -> pa.Array:
    """Largest difference between two distributions, each given by equally spaced quantiles; null without one."""
    gaps = []
    for quantiles in zip(one, other, strict=True):
        if not all(q.is_valid for q in quantiles):
            gaps.append(None)
            continue
        left, right = (q.values.to_numpy() for q in quantiles)
        points = np.concatenate([left, right])
        below = [np.searchsorted(side, points, side="right") / len(side) for side in (left, right)]
        gaps.append(float(np.abs(below[0] - below[1]).max()))
    return pa.array(gaps, pa.float64())


def compare_nights(summaries: DataFrame) -> DataFrame:
    """Each night and column against its baseline nights; null where there are none."""
    later = F.explode(F.array(*(F.date_add("night", days) for days in BASELINE)))
    merged = [F.sum("n_rows").alias("all_rows"), F.sum("n_nulls").alias("all_nulls"), F.count(F.lit(1)).alias("nights")]
    baseline = (
        summaries.withColumn("night", later)
        .groupBy("night", "column_name")
        .agg(*merged, F.hll_union_agg("distinct").alias("all_distinct"), F.kll_merge_agg_bigint("ranks").alias("all_ranks"))
    )
    # Each quantile stands in the middle of its share of the values.
    steps = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    quantiles = [
        F.when(F.col("ranks").isNotNull() & (F.col(rows) > F.col(nulls)), F.kll_sketch_get_quantile_bigint(F.col(sketch), steps))
        for rows, nulls, sketch in (("n_rows", "n_nulls", "ranks"), ("all_rows", "all_nulls", "all_ranks"))
    ]
    return summaries.join(baseline, ["night", "column_name"], "left").select(
        "night", "column_name", "n_rows",
        (F.col("all_rows") / F.col("nights")).alias("baseline_rows"),
        (F.col("n_nulls") / F.col("n_rows")).alias("null_share"),
        (F.col("all_nulls") / F.col("all_rows")).alias("baseline_null_share"),
        F.hll_sketch_estimate("distinct").alias("distinct_values"),
        F.hll_sketch_estimate("all_distinct").alias("baseline_distinct"),
        largest_gap(*quantiles).alias("shift"),
    )


def extract_drift(spark: SparkSession, store_days: DataFrame, folder: str) -> DataFrame:
    """Summarize the nights after the last stored one, then compare every night with its baseline.

    A night is the date of ``extracted_at`` and is taken when all its rows have landed. Its
    summary is stored once and never changes, so neither does its comparison.
    """
    def stored() -> DataFrame:
        return spark.read.schema(SUMMARY).parquet(folder).select(*(c.split()[0] for c in SUMMARY.split(", ")))

    try:
        done = stored().agg(F.max("night")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = None
    if done:
        store_days = store_days.where(F.col("extracted_at") >= F.lit(done + dt.timedelta(days=1)).cast("timestamp_ntz"))
    # One file, so that a night is stored in full or not at all; its size is bounded by the calendar.
    summarize_nights(store_days).coalesce(1).write.parquet(f"{folder}/run={uuid4().hex}")
    return compare_nights(stored())
