"""The nightly stages as jobs over the session's catalog.

Stage order: extract, load, model, check, forecast, experiment, publish. The
landing tables live in ``raw``, the staging views in ``staging`` and the star
tables, forecasts, lift and reporting views in ``marts``. Files (extracts and
dashboard extracts) go under the session's shared checkpoint folder, in a
folder per job and input.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators import clean_load, experiment, quality, reports, star
from storecast.operators.staging import STG_SALES_TEMPLATE, STG_STORE_TEMPLATE
from storecast.plans.forecasting import ChainForecast
from storecast.schemas import STORE_DAYS, STORE_MASTER
from storecast.session import job_folder, materialize
from storecast.sources import catalog, files
from storecast.sources.tables import Sources

log = logging.getLogger(__name__)

LANDING = {"store": ("store_master", STORE_MASTER), "sales": ("store_days", STORE_DAYS)}


class GateFailed(RuntimeError):
    """The best learned forecast did not beat the seasonal-naive baseline."""


def _folder(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    """A new folder for one output, so that runs that overlap keep theirs apart."""
    return os.path.join(job_folder(spark, job, data_dir), uuid4().hex, name)


# ---------------------------------------------------------------- extract and load
def extract_sources(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write each source table in full to a headered CSV folder; return the folders."""
    src = Sources(spark, data_dir)
    out = {}
    for landing, (source, _) in LANDING.items():
        path = _folder(spark, "extract", data_dir, landing)
        files.csv_sink(getattr(src, source), path)
        out[landing] = path
    return out


def load_extracts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Load each extract into ``raw.<landing>`` with declared types; rows per table."""
    rows = []
    for landing, (_, schema) in LANDING.items():
        df = files.csv_scan(spark, paths[landing], schema)
        rows.append((landing, catalog.raw_reload(spark, df, f"raw.{landing}")))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def ingest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both sources to CSV and (re)load the raw landing tables."""
    return load_extracts(spark, extract_sources(spark, data_dir))


# ---------------------------------------------------------------- warehouse
@dataclass
class Warehouse:
    """The staging views and star tables as stored in two namespaces of the catalog."""

    spark: SparkSession
    staging: str = "staging"
    marts: str = "marts"

    @property
    def stg_sales(self) -> DataFrame:
        return self.spark.table(f"{self.staging}.stg_sales")

    @property
    def stg_store(self) -> DataFrame:
        return self.spark.table(f"{self.staging}.stg_store")

    @property
    def dim_store(self) -> DataFrame:
        return self.spark.table(f"{self.marts}.dim_store")

    @property
    def dim_date(self) -> DataFrame:
        return self.spark.table(f"{self.marts}.dim_date")

    @property
    def fct_sales(self) -> DataFrame:
        return self.spark.table(f"{self.marts}.fct_sales")

    @property
    def joined_dim_date(self) -> DataFrame:
        return self.dim_date

    @cached_property
    def open_day_panel(self) -> DataFrame:
        return star.open_day_panel(self.fct_sales, self.dim_date)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stg_sales": self.stg_sales,
            "stg_store": self.stg_store,
            "dim_store": self.dim_store,
            "dim_date": self.dim_date,
            "fct_sales": self.fct_sales,
        }


def build_models(spark: SparkSession, sales: str = "raw.sales", staging: str = "staging", marts: str = "marts") -> DataFrame:
    """Staging views over the landing tables, star tables replaced; rows per model."""
    catalog.view_publish(
        spark,
        {
            f"{staging}.stg_sales": STG_SALES_TEMPLATE.format(source=sales),
            f"{staging}.stg_store": STG_STORE_TEMPLATE.format(source="raw.store"),
        },
    )
    wh = Warehouse(spark, staging, marts)
    catalog.table_replace(spark, star.dim_store(wh.stg_store), f"{marts}.dim_store")
    catalog.table_replace(spark, star.dim_date(wh.stg_sales.select("sale_date")), f"{marts}.dim_date")
    catalog.table_replace(spark, star.fct_sales(wh.stg_sales), f"{marts}.fct_sales")
    names = ["stg_sales", "stg_store", "dim_store", "dim_date", "fct_sales"]
    counts = [(n, wh.tables()[n].count()) for n in names]
    return spark.createDataFrame(counts, "model_name string, rows bigint")


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sources, then build the staging views and star tables."""
    ingest_load(spark, data_dir)
    return build_models(spark)


# ---------------------------------------------------------------- checks
def run_checks(spark: SparkSession, raise_on_failure: bool = True) -> DataFrame:
    """The 20 checks over the stored models; raise when any fails."""
    suite = quality.quality_suite(spark, Warehouse(spark).tables()).cache()
    rows = suite.collect()  # 20 rows, one per check
    if raise_on_failure:
        quality.raise_on_failure(rows)
    return suite


def clean_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the extract into ``raw.sales_clean`` and ``raw.sales_quarantine``, then check the clean part.

    The star tables of the clean rows go to ``clean_staging`` and ``clean_marts``; any
    failed check raises. Returns both tables' rows with their status.
    """
    src = Sources(spark, data_dir)
    catalog.raw_reload(spark, src.store_master, "raw.store")
    judged = materialize(clean_load.judge_store_days(src.store_days, src.store_master))
    accepted = F.col("status") == clean_load.ACCEPTED
    catalog.replace_together(
        spark, {"raw.sales_clean": judged.where(accepted).drop("status"), "raw.sales_quarantine": judged.where(~accepted)}
    )
    build_models(spark, "raw.sales_clean", "clean_staging", "clean_marts")
    suite = quality.quality_suite(spark, Warehouse(spark, "clean_staging", "clean_marts").tables())
    quality.raise_on_failure(suite.collect())  # 20 rows, one per check
    clean = spark.table("raw.sales_clean").withColumn("status", F.lit(clean_load.ACCEPTED))
    return clean.unionByName(spark.table("raw.sales_quarantine"))


# ---------------------------------------------------------------- forecast and lift
def run_forecast(spark: SparkSession, data_dir: str, gbm_params: dict | None = None) -> DataFrame:
    """Backtest, gate and forecast the chain series from the stored marts.

    The MAE table is written (CSV and ``marts.forecast_metrics``) before the
    gate; a failed gate raises :class:`GateFailed` and leaves ``marts.forecast``
    as it was.
    """
    plan = ChainForecast(Warehouse(spark), gbm_params=gbm_params)
    metrics = plan.metrics.select("model", "mae", "baseline_mae", "improvement_pct", "beats_baseline")
    files.csv_sink(metrics, _folder(spark, "forecast", data_dir, "mae_comparison"))
    catalog.table_replace(spark, metrics, "marts.forecast_metrics")
    verdicts = plan.gate.collect()  # one row per series
    failed = [r for r in verdicts if not r["passed"]]
    if failed or not verdicts:
        raise GateFailed(
            "best learned model does not beat seasonal naive: "
            + ", ".join(f"{r['segment']} {r['best_model']} {r['best_mae']} >= {r['naive_mae']}" for r in failed)
        )
    return catalog.table_replace(spark, plan.mart, "marts.forecast")


def run_promo_lift(spark: SparkSession) -> DataFrame:
    """Promotion lift on the stored marts, replacing ``marts.promo_effect``."""
    effect = experiment.promo_effect(Warehouse(spark).open_day_panel)
    return catalog.table_replace(spark, effect, "marts.promo_effect")


def forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then backtest, gate and forecast the chain series."""
    warehouse_build(spark, data_dir)
    return run_forecast(spark, data_dir)


def promo_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then measure promotion lift into ``marts.promo_effect``."""
    warehouse_build(spark, data_dir)
    return run_promo_lift(spark)


# ---------------------------------------------------------------- publish
PUBLISHED = ["fct_sales", "dim_store", "dim_date", "daily_sales", "store_summary", "forecast", "forecast_metrics", "promo_effect"]


def publish_views(spark: SparkSession) -> None:
    views = {"marts.daily_sales": reports.daily_sales_sql("marts."), "marts.store_summary": reports.store_summary_sql("marts.")}
    catalog.view_publish(spark, views)


def audit_published(spark: SparkSession) -> DataFrame:
    loaders = {name: catalog.catalog_loader(spark, f"marts.{name}") for name in PUBLISHED}
    return catalog.row_count_audit(spark, loaders, "object_name")


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, publish the two reporting views and audit every object."""
    warehouse_build(spark, data_dir)
    publish_views(spark)
    return audit_published(spark)


EXTRACTS = [
    ("daily_sales", "marts.daily_sales", ["date_day"]),
    ("forecast", "marts.forecast", ["forecast_date"]),
    ("store_summary", "marts.store_summary", ["total_sales DESC", "store_key"]),
    ("forecast_metrics", "marts.forecast_metrics", ["mae", "model"]),
    ("promo_effect", "marts.promo_effect", []),
]


def write_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five dashboard extracts, in their row order, as CSV files.

    The table ``extracts.<name>`` always reads the latest files of each.
    """
    rows = []
    for name, table, order in EXTRACTS:
        if not spark.catalog.tableExists(table):
            raise RuntimeError(f"extract source {table} does not exist")
        df = spark.table(table)
        if order:
            df = df.orderBy(*[F.col(o[: -len(" DESC")]).desc() if o.endswith(" DESC") else F.col(o) for o in order])
        written = catalog.publish_csv(spark, df, f"extracts.{name}", _folder(spark, "dashboard", data_dir, name))
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "extract_name string, rows bigint")


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every mart the dashboard reads, then write its five extracts."""
    warehouse_build(spark, data_dir)
    publish_views(spark)
    run_forecast(spark, data_dir)
    run_promo_lift(spark)
    return write_extracts(spark, data_dir)


# ---------------------------------------------------------------- the nightly chain
STAGES = ["extract", "load", "model", "check", "forecast", "experiment", "publish"]
DETERMINISTIC_FAILURES = (quality.CheckFailed, GateFailed)


def nightly_refresh(spark: SparkSession, data_dir: str, retries: int = 1) -> DataFrame:
    """Run the seven stages in order; stop before analytics when a check fails.

    A stage that raises a data verdict (failed checks, failed gate) fails at
    once; any other error is retried ``retries`` times. After a failed stage the
    later ones are skipped, so tables of earlier runs stay as they were. Every
    stage rewrites its outputs in full, so a rerun after a stop ends with the
    same tables.
    """
    state: dict[str, object] = {}

    def extract():
        state["paths"] = extract_sources(spark, data_dir)

    def load():
        load_extracts(spark, state["paths"])

    stages = {
        "extract": extract,
        "load": load,
        "model": lambda: build_models(spark),
        "check": lambda: run_checks(spark),
        "forecast": lambda: run_forecast(spark, data_dir),
        "experiment": lambda: run_promo_lift(spark),
        "publish": lambda: (publish_views(spark), audit_published(spark).collect()),
    }
    status = []
    blocked = False
    for order, name in enumerate(STAGES, start=1):
        if blocked:
            status.append((name, order, "skipped"))
            continue
        outcome = "failed"
        for attempt in range(1, retries + 2):
            try:
                stages[name]()
                outcome = "succeeded"
                break
            except DETERMINISTIC_FAILURES as verdict:
                log.error("stage %s stopped: %s", name, verdict)
                break
            except Exception:
                log.exception("stage %s failed in attempt %d of %d", name, attempt, retries + 1)
        status.append((name, order, outcome))
        blocked = outcome != "succeeded"
    return spark.createDataFrame(status, "stage string, stage_order int, status string")


# ---------------------------------------------------------------- single operations
def raw_reload_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land store_days in ``raw.sales`` twice with a view over it in between."""
    days = Sources(spark, data_dir).store_days
    catalog.raw_reload(spark, days, "raw.sales")
    catalog.view_publish(spark, {"raw.sales_view": "SELECT * FROM raw.sales"})
    catalog.raw_reload(spark, days, "raw.sales")
    return spark.table("raw.sales_view")


def replace_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-store report as ``marts.store_summary_table``, replacing it."""
    from storecast.plans.model import StarModel

    return catalog.table_replace(spark, StarModel(spark, data_dir).store_summary, "marts.store_summary_table")


def publish_daily_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then create or replace ``marts.daily_sales``."""
    warehouse_build(spark, data_dir)
    catalog.view_publish(spark, {"marts.daily_sales": reports.daily_sales_sql("marts.")})
    return spark.table("marts.daily_sales")


def daily_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily report as headered CSV and read it back through ``extracts.daily_sales_report``."""
    from storecast.plans.model import StarModel

    path = _folder(spark, "reports", data_dir, "daily_sales")
    return catalog.publish_csv(spark, StarModel(spark, data_dir).daily_sales, "extracts.daily_sales_report", path)


def source_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the source tables and of a forecast table, null when absent."""
    names = ["store_master", "store_days", "pos_receipts", "public_holidays", "forecast"]

    def loader(name):
        return lambda: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))

    return catalog.row_count_audit(spark, {n: loader(n) for n in names})

