"""Tables laid out by a column so that a lookup of one value reads only its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.session import shuffle_partitions
from retentio.sources import store


#: Folder name of empty text.  Spark names the folder of NULL and of empty text alike, so empty text needs a name of its own.
#: Other text that starts with this character gets it once more in front.
_EMPTY = "\u2205"


def _to_folder(value: Column) -> Column:
    return F.when((value == "") | F.startswith(value, F.lit(_EMPTY)), F.concat(F.lit(_EMPTY), value)).otherwise(value)


def _from_folder(name: Column) -> Column:
    return F.when(F.startswith(name, F.lit(_EMPTY)), F.substr(name, F.lit(2))).otherwise(name)


def write_partitioned(df: DataFrame, root: str, by: str, tie: str, partitions: int | None = None) -> str:
    """Write ``df`` as a new version partitioned by the text column ``by``; return the version folder.

    Rows are range-partitioned on (by, tie) first: each task then holds one or
    two values of ``by`` and writes few files, and a value with a large share
    of the rows is split over many tasks instead of one.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    arranged = df.withColumn(by, _to_folder(F.col(by))).repartitionByRange(n, F.col(by), F.col(tie)).sortWithinPartitions(by, tie)
    return store.write_version(arranged, root, partition_by=[by])


def read_partitioned(spark: SparkSession, folder: str, schema: T.StructType, by: str) -> DataFrame:
    """Read a partitioned table with its declared schema (no type guessing of partition values)."""
    return spark.read.schema(schema).parquet(folder).withColumn(by, _from_folder(F.col(by)))


def lookup(spark: SparkSession, folder: str, schema: T.StructType, by: str, value: str) -> DataFrame:
    """Rows whose ``by`` equals ``value``; the filter prunes the other partitions at planning time."""
    stored = spark.read.schema(schema).parquet(folder)
    return stored.where(F.col(by) == _to_folder(F.lit(value))).withColumn(by, F.lit(value))
