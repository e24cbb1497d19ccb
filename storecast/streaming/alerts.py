"""Alerts for stores that stop reporting, raised while the extract streams in.

A night can be judged once a row of a later night arrives. The state after each
micro-batch is small: the latest day of every store, whether it is silent, and the rows of
the night that is still open. Each batch writes its state and its alerts to folders of its
own, so a batch that is replayed after a stop finds them complete or makes them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.schemas import STORE_DAYS
from storecast.sources.catalog import marker
from storecast.streaming.jobs import _reader

#: Days that a store's latest day may lag behind the chain's before it counts as silent.
SILENT_DAYS = 3
STATE = "kind string, store_id long, night date, latest date, silent boolean"
ALERTS = ["store_id", "alert_night", "last_sale_date"]


def judge_nights(stores: DataFrame, reports: DataFrame) -> DataFrame:
    """Go through complete nights: each store's spells with one latest day, and where they turn silent.

    ``stores`` (store_id, latest, silent) is the state before them; ``reports`` (store_id,
    night, latest) has the greatest sale date that each store sent each night. Returns
    store_id, latest, is_last, silent and alert_night, null where the spell starts no
    alert. The chain's latest day only rises, so a spell that turns silent stays so.
    """
    first = reports.agg(F.min("night"))
    by_night = Window.partitionBy("store_id").orderBy("night", "reported")
    so_far = by_night.rowsBetween(Window.unboundedPreceding, 0)
    spells = (
        reports.withColumns({"reported": F.lit(True), "silent": F.lit(False)})
        .unionByName(stores.select("store_id", "latest", "silent", first.scalar().alias("night"), F.lit(False).alias("reported")))
        .withColumns({"latest": F.max("latest").over(so_far), "until": F.lead("night").over(by_night)})
        .withColumn("due", F.date_add("latest", SILENT_DAYS))
    )
    # For every day that the chain reaches, the night on which it does; both are bounded by the calendar.
    chain = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    before = F.coalesce(stores.agg(F.max("latest")).scalar(), reports.agg(F.date_add(F.min("latest"), -1)).scalar())
    nightly = reports.groupBy("night").agg(F.max("latest").alias("latest")).withColumn("reached", F.greatest(F.max("latest").over(chain), before))
    nightly = nightly.withColumn("from", F.coalesce(F.lag("reached").over(Window.orderBy("night")), before))
    reached = nightly.where("reached > from").select(
        F.explode(F.sequence(F.date_add("from", 1), "reached")).alias("due"), F.col("night").alias("reached_on")
    )
    turns = F.when(F.col("due") <= before, F.col("night")).otherwise(F.greatest("night", "reached_on"))
    judged = (
        spells.join(F.broadcast(reached), "due", "left")
        .withColumn("turns", F.when((F.col("due") <= before) | F.col("reached_on").isNotNull(), turns))
        .withColumn("turns", F.when(F.col("until").isNull() | (F.col("turns") < F.col("until")), F.col("turns")))
        # A store that is silent already stays so through a spell that begins silent. The state
        # before the first night has no night of its own, so it hands its silence on.
        .withColumn("quiet", F.col("turns").isNotNull() | (~F.col("reported") & F.col("silent") & (F.col("until") == F.col("night"))))
    )
    was_quiet = F.when(F.col("reported"), F.coalesce(F.lag("quiet").over(by_night), F.lit(False))).otherwise(F.col("silent"))
    return judged.select(
        "store_id", "latest", F.col("until").isNull().alias("is_last"), F.col("quiet").alias("silent"),
        F.when(F.col("turns").isNotNull() & ~((F.col("turns") == F.col("night")) & was_quiet), F.col("turns")).alias("alert_night"),
    )


def judge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's rows to the open night and judge the nights that are complete now."""
    state, alerts = f"{root}/state", f"{root}/alerts"
    if marker(spark, f"{state}/batch={batch_id}"):
        return
    # Streams turn adaptive execution off for the sake of operators with state, which this one has not.
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    before = spark.createDataFrame([], STATE)
    if batch_id > 0:
        before = spark.read.schema(STATE).parquet(f"{state}/batch={batch_id - 1}")
    rows = batch.select("store_id", F.to_date("extracted_at").alias("night"), F.col("sale_date").alias("latest"))
    rows = rows.unionByName(before.where("kind = 'open'").select(*rows.columns)).groupBy("store_id", "night").agg(F.max("latest").alias("latest")).persist()
    last = rows.agg(F.max("night")).first()[0]
    stores = before.where("kind = 'store'").select("store_id", "latest", "silent")
    complete = rows.where(F.col("night") < F.lit(last))
    none = F.lit(None)
    if not complete.isEmpty():
        judged = judge_nights(stores, complete).persist()
        found = judged.where("alert_night IS NOT NULL").select("store_id", "alert_night", F.col("latest").alias("last_sale_date"))
        found.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")
        stores = judged.where("is_last").select("store_id", "latest", "silent")
    kept = stores.select(F.lit("store").alias("kind"), "store_id", none.cast("date").alias("night"), "latest", "silent")
    waiting = rows.where(F.col("night") == F.lit(last)).select(F.lit("open").alias("kind"), "store_id", "night", "latest", none.cast("boolean").alias("silent"))
    kept.unionByName(waiting).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")


def silent_store_alerts(
    spark: SparkSession, source: str, root: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every extract file of ``source`` not yet processed; returns all alerts so far.

    Files arrive in the order of ``extracted_at``. A store is silent after a night if its
    latest day is three or more days before the chain's. Each unbroken run of silent nights
    gives one alert, for its first night. The last night is still open and gives none.
    """
    query = (
        _reader(spark, STORE_DAYS, file_pattern, max_files_per_trigger)
        .parquet(source)
        .writeStream.foreachBatch(lambda rows, batch_id: judge_batch(spark, rows, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not marker(spark, f"{root}/alerts/batch=*"):
        return spark.createDataFrame([], "store_id long, alert_night date, last_sale_date date")
    return spark.read.parquet(f"{root}/alerts").select(*ALERTS)


SILENT_STORE_ALERTS_SQL = """
WITH rows AS (SELECT store_id, CAST(extracted_at AS DATE) AS night, sale_date FROM store_days),
nights AS (SELECT DISTINCT night FROM rows),
latest AS (
  SELECT n.night, r.store_id, MAX(r.sale_date) AS latest
  FROM nights n JOIN rows r ON r.night <= n.night GROUP BY n.night, r.store_id),
judged AS (
  SELECT night, store_id, latest, MAX(latest) OVER (PARTITION BY night) - latest >= 3 AS silent FROM latest),
compared AS (
  SELECT *, lag(silent) OVER (PARTITION BY store_id ORDER BY night) AS before FROM judged)
SELECT store_id, night AS alert_night, latest AS last_sale_date
FROM compared WHERE silent AND NOT COALESCE(before, FALSE) AND night < (SELECT MAX(night) FROM nights)
"""
