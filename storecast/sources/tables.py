"""Read the source tables of a data folder with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storecast.schemas import SOURCE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def file_version(spark: SparkSession, path: str) -> str:
    """Changes when a table that is one file is replaced; empty for a folder, which only gains files."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").limit(2).collect()
    if len(files) != 1 or files[0]["path"].rstrip("/").rsplit("/", 1)[-1] != path.rstrip("/").rsplit("/", 1)[-1]:
        return ""
    return f"{files[0]['length']}-{files[0]['modificationTime']}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table as Parquet, with the declared schema (no inference).

    Columns the caller does not select are pruned at the scan, and filters on
    them are pushed into the Parquet reader.
    """
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Sources:
    """The four source tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    @property
    def store_master(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "store_master")

    @property
    def store_days(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "store_days")

    @property
    def pos_receipts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "pos_receipts")

    @property
    def public_holidays(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "public_holidays")
