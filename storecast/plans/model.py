"""The staging and star models of one data folder, built lazily from sources."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storecast.operators import reports, star, staging
from storecast.sources.tables import Sources


@dataclass
class StarModel:
    """Staging views, dimensions, fact and panel over one folder's sources.

    Every property is a lazy DataFrame; Catalyst prunes the columns each
    consumer needs down to the Parquet scan.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def sources(self) -> Sources:
        return Sources(self.spark, self.data_dir)

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stg_sales(self.sources.store_days)

    @cached_property
    def stg_store(self) -> DataFrame:
        return staging.stg_store(self.sources.store_master)

    @cached_property
    def dim_store(self) -> DataFrame:
        return star.dim_store(self.stg_store)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.sources.store_days)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return star.fct_sales(self.stg_sales)

    # Built lazily, the date dimension is a function of the facts' own dates, so
    # reports compute its columns from the date instead of scanning twice.
    joined_dim_date = None

    @cached_property
    def open_day_panel(self) -> DataFrame:
        return star.open_day_panel(self.fct_sales, self.joined_dim_date)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return reports.daily_sales(self.fct_sales, self.joined_dim_date)

    @cached_property
    def store_summary(self) -> DataFrame:
        return reports.store_summary(self.fct_sales, self.dim_store)

    def tables(self) -> dict[str, DataFrame]:
        """The five checked models by name."""
        return {
            "stg_sales": self.stg_sales,
            "stg_store": self.stg_store,
            "dim_store": self.dim_store,
            "dim_date": self.dim_date,
            "fct_sales": self.fct_sales,
        }
