"""Table size, ordered previews and per-customer first rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (all rows) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)).cast("int"))


def first_rows(df: DataFrame, order: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order; Spark runs this as a distributed top-k."""
    return df.orderBy(*order).limit(n)


def sorted_report(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    return df.orderBy(*order)


def first_values_per_key(
    df: DataFrame, key: str, value: str, n: int = 5, salts: int = 32, position: str = "position"
) -> DataFrame:
    """The ``n`` smallest ``value`` entries of each ``key`` (repeats counted), numbered 1..n.

    A key holding a large share of the rows would put all of them in one
    window task, so the first pass ranks within (key, salt) groups and keeps
    ``n`` per group; the second pass ranks the at most ``n * salts``
    survivors of each key.  The result is exact: a key's n smallest values
    are among the n smallest of every salt group.
    """
    salted = df.where(F.col(key).isNotNull()).select(
        key, value, F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(salts)).alias("_salt")
    )
    inner = Window.partitionBy(key, "_salt").orderBy(F.col(value).asc_nulls_last())
    survivors = salted.withColumn("_rn", F.row_number().over(inner)).where(F.col("_rn") <= n)
    outer = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_last(), F.col("_salt"), F.col("_rn"))
    return (
        survivors.withColumn(position, F.row_number().over(outer))
        .where(F.col(position) <= n)
        .select(key, F.col(position).cast("int").alias(position), value)
    )
