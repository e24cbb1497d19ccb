"""Catalog tables and views: landing reloads, table replacement, views, audits.

Every load writes a folder of its own and then points the table at it. Views over
the table survive, loads that overlap do not touch each other's files, and a result
that was read from an earlier load stays readable. Folders of earlier loads are left
for the warehouse's retention to remove. Namespaces are created when absent.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storecast.sources import files


def ensure_namespace(spark: SparkSession, name: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def _store(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` to a new folder of the session's warehouse and return the folder."""
    if "." in table:
        ensure_namespace(spark, table.split(".")[0])
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    db, _, name = table.rpartition(".")
    folder = f"{warehouse}/{db or 'default'}.db/{name}/{uuid4().hex}"
    df.write.parquet(folder)
    return folder


def _point(spark: SparkSession, table: str, folder: str, source: str = "parquet", schema: StructType | None = None, **options: str) -> None:
    """Make ``table`` read ``folder``; create it if it does not exist."""
    if not spark.catalog.tableExists(table):
        try:
            spark.catalog.createTable(table, path=folder, source=source, schema=schema, **options)
            return
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":  # another load was faster
                raise
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def raw_reload(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Land ``df`` in ``table``: create it on the first load, replace its rows afterwards.

    Columns are matched by name. Returns the number of rows landed by this load.
    """
    if spark.catalog.tableExists(table):
        df = df.select(*spark.table(table).columns)
    folder = _store(spark, df, table)
    _point(spark, table, folder)
    return spark.read.parquet(folder).count()


def table_replace(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as ``table``, replacing rows and schema of any earlier table."""
    folder = _store(spark, df, table)
    stored = spark.read.parquet(folder)
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != stored.dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    _point(spark, table, folder)
    return stored


def publish_csv(spark: SparkSession, df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write ``df`` as headered CSV to the new ``folder`` and make ``table`` read it from there.

    Readers of the table always find the latest output under one name. Those who still
    read an earlier one keep its files.
    """
    files.csv_sink(df, folder)
    ensure_namespace(spark, table.split(".")[0])
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    _point(spark, table, folder, "csv", df.schema, **files.CSV_OPTIONS, multiLine="true")
    return spark.table(table)


def replace_together(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace several tables; all results are stored before the first table changes."""
    folders = {table: _store(spark, df, table) for table, df in tables.items()}
    for table, folder in folders.items():
        _point(spark, table, folder)


def view_publish(spark: SparkSession, views: dict[str, str]) -> None:
    """Create the namespaces and create or replace each view from its SQL."""
    for name in views:
        if "." in name:
            ensure_namespace(spark, name.split(".")[0])
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def try_count(loader) -> int | None:
    """Row count of what ``loader()`` returns, or None when it does not exist."""
    try:
        return loader().count()
    except AnalysisException as error:
        if error.getCondition() not in ("TABLE_OR_VIEW_NOT_FOUND", "PATH_NOT_FOUND"):
            raise
        return None


def catalog_loader(spark: SparkSession, table: str):
    return lambda: spark.table(table)


def row_count_audit(spark: SparkSession, loaders: dict[str, object], name_column: str = "table_name") -> DataFrame:
    """One row per name: its row count, or null when the object does not exist.

    Each count is one aggregation job on the cluster; only the counts (one
    number per audited object) reach the driver.
    """
    rows = [(name, try_count(load)) for name, load in loaders.items()]
    return spark.createDataFrame(rows, f"{name_column} string, rows bigint")


def marker(spark: SparkSession, path: str) -> bool:
    """Whether a completed Spark write left its success marker at ``path``."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False
