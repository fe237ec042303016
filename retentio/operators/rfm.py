"""Recency, frequency and monetary scoring of retail customers.

Metrics per customer: recency is whole 24-hour spans from the last purchase
to a snapshot one day after the latest purchase of all lines; frequency is
the line count; monetary is the sum of unit price x quantity.  Quartile
scores cut at exact interpolated quantiles, so equal values always share a
score.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.labels import rfm_level
from retentio.functions.numeric import round_half_even
from retentio.functions.scalars import scalars
from retentio.operators.ranking import QUARTILES, bucket_by_edges, edges_by_column, quantile_edges
from retentio.session import materialize


def line_spend(lines: DataFrame) -> DataFrame:
    return lines.withColumn("spend", F.col("unit_price") * F.col("quantity"))


def customer_spend(lines: DataFrame) -> DataFrame:
    """Exact decimal spend per known customer."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("spend"))
    )


def spend_quartiles(lines: DataFrame, strict_edges: bool = True) -> DataFrame:
    """Spend quartile 1..4 per customer, cut at exact interpolated quantiles of spend."""
    spend = materialize(customer_spend(lines))
    edges = quantile_edges(spend, "spend", QUARTILES)
    if not edges:
        return spend.withColumn("spend_quartile", F.lit(None).cast("int"))
    return spend.withColumn(
        "spend_quartile", bucket_by_edges(F.col("spend"), edges, strict_edges, spend.schema["spend"].dataType)
    )


def customer_totals(lines: DataFrame) -> DataFrame:
    """Stored totals per customer: first and last purchase, lines and spend; lines without a customer form one row."""
    return materialize(lines.groupBy("customer_id").agg(
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
        F.count("order_id").alias("frequency"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("monetary"),
    ))


def _recency(last: Column, snapshot: Column) -> Column:
    return F.timestamp_diff("DAY", last, snapshot).cast("int").alias("recency")


def metrics_of(totals: DataFrame, *more: str) -> DataFrame:
    """``rfm_metrics`` from ``customer_totals``, with ``more`` of their columns.

    The snapshot is one day after the latest purchase of any line, including
    lines without a customer.
    """
    snapshot = scalars(totals.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("_snapshot")))["_snapshot"]
    return totals.where(F.col("customer_id").isNotNull()).select(
        "customer_id", _recency(F.col("last_purchase"), snapshot), "frequency", "monetary", *more)


def rfm_metrics(lines: DataFrame) -> DataFrame:
    """recency (int), frequency (bigint), monetary (decimal) per known customer; the lines are read once."""
    return metrics_of(customer_totals(lines))


def rfm_metrics_at(lines: DataFrame, snapshots: Mapping[str, str]) -> dict[str, DataFrame]:
    """``rfm_metrics`` as they were at several moments, from one scan of the lines.

    ``snapshots`` maps a name to a time.  Only lines before that time count, and
    only customers who have one get a row.
    """
    measures = []
    for name, moment in snapshots.items():
        known = F.col("purchase_time") < F.lit(moment).cast("timestamp_ntz")
        measures += [
            F.max(F.when(known, F.col("purchase_time"))).alias(f"{name}_last"),
            F.count(F.when(known, F.col("order_id"))).alias(f"{name}_frequency"),
            F.sum(F.when(known, F.col("unit_price") * F.col("quantity"))).alias(f"{name}_monetary"),
        ]
    totals = materialize(lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*measures))
    return {
        name: totals.where(F.col(f"{name}_last").isNotNull()).select(
            "customer_id", _recency(F.col(f"{name}_last"), F.lit(moment).cast("timestamp_ntz")),
            F.col(f"{name}_frequency").alias("frequency"), F.col(f"{name}_monetary").alias("monetary"))
        for name, moment in snapshots.items()
    }


def rfm_level_migration(lines: DataFrame, before: str, after: str) -> DataFrame:
    """Score and level of each customer at two moments, each against that moment's own quartiles.

    Customers without a line before the earlier moment have NULLs there.
    """
    scored = {name: rfm_levels(rfm_quartiles(metrics)).select(
        "customer_id", F.col("rfm_score").alias(f"score_{name}"), F.col("rfm_level").alias(f"level_{name}"))
        for name, metrics in rfm_metrics_at(lines, {"before": before, "after": after}).items()}
    return scored["after"].join(scored["before"], "customer_id", "left").select(
        "customer_id", "score_before", "level_before", "score_after", "level_after")


def rfm_quartiles(metrics: DataFrame, strict_edges: bool = True) -> DataFrame:
    """Quartile scores r (recent = 4), f, m, the three-digit segment and their sum."""
    metrics = materialize(metrics)
    edges = edges_by_column(metrics, ["recency", "frequency", "monetary"], QUARTILES)
    for name, e in edges.items():
        if not e:
            return metrics.select(
                "*", *[F.lit(None).cast("int").alias(c) for c in ("r", "f", "m")],
                F.lit(None).cast("string").alias("rfm_segment"), F.lit(None).cast("int").alias("rfm_score"),
            )
    recency, f, m = [
        bucket_by_edges(F.col(c), edges[c], strict_edges, metrics.schema[c].dataType) for c in ("recency", "frequency", "monetary")
    ]
    r = (F.lit(5) - recency).cast("int")
    scored = metrics.withColumn("r", r).withColumn("f", f).withColumn("m", m)
    return scored.withColumn(
        "rfm_segment", F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string"))
    ).withColumn("rfm_score", (F.col("r") + F.col("f") + F.col("m")).cast("int"))


def rfm_levels(scores: DataFrame, high: int = 10, medium: int = 6) -> DataFrame:
    return scores.withColumn("rfm_level", rfm_level(F.col("rfm_score"), high, medium))


def rfm_level_summary(levels: DataFrame) -> DataFrame:
    """Mean metrics (rounded half to even at one place) and customer count per level."""
    return levels.groupBy("rfm_level").agg(
        round_half_even(F.avg(F.col("recency").cast("double")), 1).alias("recency_mean"),
        round_half_even(F.avg(F.col("frequency").cast("double")), 1).alias("frequency_mean"),
        round_half_even(F.sum("monetary").cast("double") / F.count(F.lit(1)), 1).alias("monetary_mean"),
        F.count(F.lit(1)).alias("customers"),
    )
