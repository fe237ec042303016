"""Whole-table statistics used as values inside row expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalars(agg: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar subquery expression.

    Spark computes the aggregate once (the subqueries over one aggregate are
    merged into a single one) and hands the values to every task, so rows
    never need to be joined with the statistics.
    """
    return {c: agg.select(c).scalar() for c in agg.columns}
