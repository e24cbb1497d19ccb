"""Relational sources and targets over JDBC.

The extract reads a table in parallel ranges of a numeric key; rows outside
the given bounds still arrive (the first and last ranges are open-ended). The
bulk load truncates the target and inserts in batches, keeping the table's own
definition. A query can also run inside the database and be read as a frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full snapshot of ``table`` read as ``partitions`` parallel ranges of ``key``."""
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` executed inside the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_bulk_load(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 5000,
    properties: dict[str, str] | None = None,
) -> None:
    """Truncate ``table`` and insert every row of ``df`` in batches.

    ``truncate`` keeps the table definition (columns, types, indexes) instead of
    dropping and recreating it from the frame's schema.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )
