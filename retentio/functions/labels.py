"""Labels attached to scores.

The label texts below are the values users filter and report on; they are
stated in full and never truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFM levels by score: High from 10, Medium from 6 to 9, Low below.
RFM_HIGH, RFM_MEDIUM, RFM_LOW = "High", "Medium", "Low"
# Revenue priority labels.
HIGH_PRIORITY, LOW_PRIORITY = "High Priority Customer", "Low Priority Customer"
# Review satisfaction levels.
SATISFIED, NEUTRAL, UNSATISFIED = "Satisfied", "Neutral", "Unsatisfied"
# Payment classes, top third first.
CLASS_A, CLASS_B, CLASS_C = "Class A", "Class B", "Class C"
# Reasons for refusing a sign-up request.
ALREADY_EXISTS, MISSING_ID = "Customer Already Exists", "Missing id"
# Audit actions.
INSERT, UPDATE, DELETE = "Insert", "Update", "Delete"


def rfm_level(score: Column, high: int = 10, medium: int = 6) -> Column:
    return (
        F.when(score >= high, F.lit(RFM_HIGH))
        .when(score >= medium, F.lit(RFM_MEDIUM))
        .otherwise(F.lit(RFM_LOW))
    )


def satisfaction_level(rating: Column) -> Column:
    return (
        F.when(rating > 4, F.lit(SATISFIED))
        .when(rating > 3, F.lit(NEUTRAL))
        .otherwise(F.lit(UNSATISFIED))
    )


def payment_class(tile: Column) -> Column:
    return (
        F.when(tile == 3, F.lit(CLASS_A))
        .when(tile == 2, F.lit(CLASS_B))
        .otherwise(F.lit(CLASS_C))
    )


def same_text(column: Column, value: str) -> Column:
    """Text equality ignoring letter case and trailing spaces; accents still count."""
    return F.lower(F.rtrim(column)) == F.lower(F.rtrim(F.lit(value)))
