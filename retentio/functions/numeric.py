"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` places by scaling, as NumPy does."""
    scale = float(10**digits)
    return F.rint(x.cast("double") * scale) / scale


def positive_log(x: Column) -> Column:
    """Natural log, NULL for zero or negative input (never infinity or NaN)."""
    return F.when(x > 0, F.log(x.cast("double")))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num / den)
