"""Session construction and the shared work folder.

Jobs that cut lineage or keep streaming progress write under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is read from the session;
only when it is unset (a laptop, a unit test) does the caller supply one.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "storecast",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is ``spark.checkpoint.dir`` when the cluster sets it, else the checkpoint
    folder set on the SparkContext, else a ``_storecast`` folder inside the
    catalog warehouse, which on a cluster also lives on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_storecast"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set the SparkContext checkpoint folder to ``fallback`` only when unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job's state, keyed by the inputs it was run on.

    Different inputs get different folders, so a rerun on the same input resumes
    from its own progress and never mixes with another input's state. The
    package version is part of the key, so state written in an older layout is
    never resumed by newer code.
    """
    from storecast import __version__

    key = hashlib.sha1("|".join((__version__, *parts)).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "storecast", job, key)


def materialize(df):
    """Cut lineage: write ``df`` to the session's checkpoint folder and read it back.

    Results that took model fits to compute are stored once and reused, so a
    lost executor or a second consumer never refits them.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark) + "/storecast/checkpoints")
    return df.checkpoint(eager=True)


def spread_by(df, *cols, tasks_per_core: int = 4):
    """Hash-partition ``df`` on ``cols`` over every core for compute-heavy groups.

    Model fitting per group costs far more than its input's bytes suggest, so
    the partition count is pinned to a few tasks per core instead of being
    coalesced by size or taken from the shuffle setting (many near-empty
    tasks each pay the Python worker start-up); several tasks per core even out
    groups of unequal cost.
    A grouped operator on the same columns reuses this partitioning without
    another shuffle.
    """
    spark = df.sparkSession
    cores = max(spark.sparkContext.defaultParallelism, 1)
    return df.repartition(cores * tasks_per_core, *cols)
