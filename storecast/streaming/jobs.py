"""Streaming jobs: store-day sales from the receipt stream, and the current
store-day table from the extract stream.

Both read a Parquet folder or file as a stream, keep their progress in a
checkpoint, and merge every micro-batch into Parquet tables with the
exactly-once commit of :mod:`storecast.streaming.commit`. State lives in
storage, partitioned by business day or month, so it is not bounded by
executor memory and a late row (weeks after its day) only rewrites that
day's or month's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.receipts import RECEIPT_VALUES, distinct_receipts, rollup_store_days
from storecast.operators.upsert import STORE_DAY_COLUMNS, merge_store_days
from storecast.schemas import POS_RECEIPTS, STORE_DAYS
from storecast.sources.catalog import marker
from storecast.streaming.commit import publish, read_partitions, staged_path, write_staged

# ---------------------------------------------------------------- receipts
def merge_receipt_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Count the batch's receipts once and refresh the store-days they touch.

    Receipts already kept (from earlier batches) for the batch's business days
    are merged with the batch's rows by receipt_id, so a receipt seen again
    counts once and only fills fields it lacked. The touched days' store-day
    rows are recomputed from all their receipts.
    """
    seen_path, rollup_path = f"{root}/receipts", f"{root}/store_days"
    done = staged_path(root, batch_id, "store_days")
    if not marker(spark, done):
        rows = own = batch.select("receipt_id", *RECEIPT_VALUES, "uploaded_at").persist()
        # Distinct business days of one batch: bounded by the calendar.
        days = [r[0] for r in rows.select(F.to_date("rung_at")).distinct().collect()]
        seen = read_partitions(spark, seen_path, "sale_date", days)
        if seen is not None:
            rows = seen.select(*rows.columns).unionByName(rows)
        fresh = distinct_receipts(rows).withColumn("sale_date", F.to_date("rung_at"))
        write_staged(fresh, staged_path(root, batch_id, "receipts"), "sale_date")
        staged_receipts = spark.read.parquet(staged_path(root, batch_id, "receipts"))
        write_staged(rollup_store_days(staged_receipts), done, "sale_date")
        own.unpersist()
    publish(spark, staged_path(root, batch_id, "receipts"), seen_path, "sale_date")
    publish(spark, done, rollup_path, "sale_date")


def _reader(spark: SparkSession, schema, file_pattern: str | None, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def receipts_stream_rollup(
    spark: SparkSession,
    source: str,
    root: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every receipt file of the ``source`` folder not yet processed.

    Returns the store-day table. ``file_pattern`` picks the folder's receipt
    files when it holds other files too.
    """
    reader = _reader(spark, POS_RECEIPTS, file_pattern, max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: merge_receipt_batch(spark, df, bid, f"{root}/state"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_rollup(spark, root)


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/state/store_days").select(
        F.col("store_id").cast("bigint"),
        F.col("sale_date").cast("date"),
        F.col("sales").cast("decimal(22,2)"),
        F.col("customers").cast("bigint"),
        F.col("units").cast("bigint"),
        F.col("promo").cast("int"),
        F.col("open_flag").cast("int"),
    )


# ---------------------------------------------------------------- store-day extract
def merge_store_day_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge a batch of extract rows into the current table, month partitions only."""
    current_path = f"{root}/current"
    done = staged_path(root, batch_id, "current")
    if not marker(spark, done):
        rows = batch.select(*STORE_DAY_COLUMNS).persist()
        # Distinct sale months of one batch: bounded by the calendar.
        months = [r[0] for r in rows.select(F.trunc("sale_date", "month")).distinct().collect()]
        current = read_partitions(spark, current_path, "sale_month", months)
        merged = merge_store_days(current.drop("sale_month") if current is not None else None, rows)
        write_staged(merged.withColumn("sale_month", F.trunc("sale_date", "month")), done, "sale_month")
        rows.unpersist()
    publish(spark, done, current_path, "sale_month")


def store_day_stream_upsert(
    spark: SparkSession,
    source: str,
    root: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every extract file of the ``source`` folder not yet processed.

    Returns the current store-day table.
    """
    reader = _reader(spark, STORE_DAYS, file_pattern, max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(lambda df, bid: merge_store_day_batch(spark, df, bid, f"{root}/state"))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, root)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    df = spark.read.parquet(f"{root}/state/current")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in STORE_DAYS.fields])
