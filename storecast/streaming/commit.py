"""Exactly-once merges of micro-batches into partitioned Parquet tables.

A batch is committed in two steps. First its merged partitions are computed
from the table as it stands and written to ``_staged/batch=<id>``; Spark's
success marker says the staging write is complete. Then the staged
partitions replace the table's partitions of the same key (dynamic partition
overwrite). When the stream restarts and replays a batch whose staging is
complete, the staged result is published again instead of being recomputed
from a table that may already contain it, so no batch is applied twice and
none is lost. Only the partitions a batch touches are read and rewritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def staged_path(root: str, batch_id: int, part: str) -> str:
    return f"{root}/_staged/batch={batch_id}/{part}"


def read_partitions(spark: SparkSession, path: str, column: str, values: list) -> DataFrame | None:
    """Rows of the partitioned table at ``path`` whose ``column`` is in ``values``.

    None when the table has never been written. The filter on the partition
    column prunes the listing to the touched folders.
    """
    if not values:
        return None
    try:
        table = spark.read.parquet(path)
    except AnalysisException:
        return None
    return table.filter(f"{column} IN ({', '.join(repr(str(v)) for v in values)})")


def publish(spark: SparkSession, staged: str, target: str, column: str) -> None:
    """Replace the target's partitions with the staged ones."""
    (
        spark.read.parquet(staged)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )


def write_staged(df: DataFrame, path: str, column: str) -> None:
    """Write a batch's result to its own staging folder; the job's success
    marker at the folder root records that the write completed."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)
