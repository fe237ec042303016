"""Named access for SQL users: safe column selection and published views."""

from __future__ import annotations

import re
from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def select_columns(tables: Mapping[str, DataFrame], table: str, columns: str | Sequence[str]) -> DataFrame:
    """Columns (or ``'*'``) of a named table, accepting plain identifiers only.

    Names are matched against the table's own columns, ignoring case; nothing
    is ever spliced into SQL text, so input like ``id; DROP`` is refused.
    """
    if not isinstance(table, str) or not IDENTIFIER.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    lowered = {k.lower(): v for k, v in tables.items()}
    if table.lower() not in lowered:
        raise ValueError(f"unknown table: {table!r}")
    df = lowered[table.lower()]
    if columns == "*" or columns == ["*"]:
        return df.select(*df.columns)
    wanted = [columns] if isinstance(columns, str) else list(columns)
    by_lower = {c.lower(): c for c in df.columns}
    chosen = []
    for c in wanted:
        if not isinstance(c, str) or not IDENTIFIER.match(c):
            raise ValueError(f"not a plain column name: {c!r}")
        if c.lower() not in by_lower:
            raise ValueError(f"unknown column {c!r} of {table!r}")
        chosen.append(by_lower[c.lower()])
    return df.select(*chosen)


def folder_sql(folder: str) -> str:
    """A Parquet folder as a table in SQL text; each query that names it lists the files anew."""
    return "parquet.`" + folder.replace("`", "``") + "`"


def publish_views(spark: SparkSession, views: Mapping[str, str]) -> DataFrame:
    """Register each SQL text as a temporary view; return (view_name, rows) of each.

    The text is planned whenever the view is read.  Counting the rows also checks
    that every view resolves.
    """
    for name, text in views.items():
        if not IDENTIFIER.match(name):
            raise ValueError(f"not a plain view name: {name!r}")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return view_sizes(spark, list(views))


def view_sizes(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(view_name, rows) of the published views, as they are now."""
    parts = [spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows") for name in names]
    return reduce(DataFrame.unionByName, parts)
