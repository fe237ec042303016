"""Table access by name under a data folder holding one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retentio.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Shop:
    """Lazy bundle of the shop tables under one folder; each attribute is a DataFrame."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
