"""Monthly first-purchase cohorts over retail lines.

A customer's cohort is the month of their first purchase; a line's cohort
index counts calendar months from it, starting at 1.  Lines are first reduced
to one row per (customer, month), so a customer with a huge share of the
lines costs no more than any other after the map-side aggregation, and the
cohort is assigned on that small table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import month_start, months_between_index
from retentio.functions.numeric import round_half_even
from retentio.session import materialize

DEFAULT_PERIODS = tuple(range(1, 27))


def customer_lines(lines: DataFrame) -> DataFrame:
    """Lines of known customers (NULL customer_id left out)."""
    return lines.where(F.col("customer_id").isNotNull())


def customer_months(lines: DataFrame) -> DataFrame:
    """One row per (customer, purchase month) with the line count, price sum and cohort.

    Columns: customer_id, purchase_month, lines, price_sum, cohort_month, cohort_index.
    """
    per_month = (
        customer_lines(lines)
        .groupBy("customer_id", month_start(F.col("purchase_time")).alias("purchase_month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("price_sum"))
    )
    first = Window.partitionBy("customer_id")
    return per_month.withColumn("cohort_month", F.min("purchase_month").over(first)).withColumn(
        "cohort_index", months_between_index(F.col("purchase_month"), F.col("cohort_month"))
    )


def cohort_activity(lines: DataFrame) -> DataFrame:
    """Distinct active customers per (cohort_month, cohort_index)."""
    return customer_months(lines).groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("customers")
    )


def cohort_sizes(lines: DataFrame) -> DataFrame:
    """Customers per first-purchase month."""
    return (
        customer_months(lines)
        .where(F.col("cohort_index") == 1)
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers, cohort size and retention share per (cohort_month, cohort_index)."""
    activity = cohort_activity(lines)
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_index") == 1, F.col("customers"))).over(cohort)
    return (
        activity.withColumn("cohort_size", size)
        .withColumn("retention", F.col("customers") / F.col("cohort_size"))
        .select("cohort_month", "cohort_index", "customers", "cohort_size", "retention")
    )


def cohort_average_price(lines: DataFrame, divisor: float = 10.0) -> DataFrame:
    """Mean unit price per line (not weighted by quantity) / ``divisor`` per cohort cell."""
    cells = customer_months(lines).groupBy("cohort_month", "cohort_index").agg(
        F.sum("price_sum").alias("_sum"), F.sum("lines").alias("_n")
    )
    return cells.select(
        "cohort_month",
        "cohort_index",
        ((F.col("_sum").cast("double") / F.col("_n")) / F.lit(float(divisor))).alias("avg_price"),
    )


def wide(cells: DataFrame, value: str, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """Pivot (cohort_month, cohort_index, value) to one row per cohort and columns m1..mN.

    The period list is passed to ``pivot``, so no extra job discovers it, and
    empty cells stay NULL.
    """
    pivoted = cells.groupBy("cohort_month").pivot("cohort_index", list(periods)).agg(F.first(value))
    return pivoted.select("cohort_month", *[F.col(str(p)).alias(f"m{p}") for p in periods])


def cohort_count_matrix(lines: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    return wide(cohort_activity(lines), "customers", periods)


def retention_matrix(lines: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """Retention as percentages: rounded half to even at 3 places, then times 100."""
    return retention_matrix_of(cohort_retention(lines), periods)


def retention_matrix_of(retention: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS) -> DataFrame:
    """``retention_matrix`` from cells already computed by ``cohort_retention``."""
    cells = retention.withColumn("pct", round_half_even(F.col("retention"), 3) * F.lit(100.0))
    return wide(cells, "pct", periods)


def average_price_matrix(
    lines: DataFrame, periods: Sequence[int] = DEFAULT_PERIODS, divisor: float = 10.0
) -> DataFrame:
    cells = cohort_average_price(lines, divisor).withColumn(
        "avg1", round_half_even(F.col("avg_price"), 1)
    )
    return wide(cells, "avg1", periods)


def customer_day_offsets(lines: DataFrame) -> DataFrame:
    """Sum over a customer's lines of (day of month of the line - day of month of the first purchase).

    One aggregation: the sum of days minus line count times the first day.
    """
    per_customer = customer_lines(lines).groupBy("customer_id").agg(
        F.sum(F.dayofmonth("purchase_time")).alias("_days"),
        F.count(F.lit(1)).alias("_n"),
        F.min("purchase_time").alias("_first"),
    )
    return per_customer.select(
        "customer_id",
        (F.col("_days") - F.col("_n") * F.dayofmonth("_first")).cast("long").alias("cohort_days"),
    )


def cohort_index_lines(lines: DataFrame) -> DataFrame:
    """Each line of a known customer with first purchase, months, cohort index and day offset.

    The per-customer first purchase is stored before it is joined back: a join
    with an aggregate on the same key would reuse its partitioning, and
    adaptive execution could not split a customer with a large share of the lines.
    """
    known = customer_lines(lines)
    first = known.groupBy("customer_id").agg(F.min("purchase_time").alias("first_purchase"))
    joined = known.join(materialize(first), "customer_id")
    return joined.select(
        "customer_id",
        "order_id",
        "stock_code",
        "quantity",
        "unit_price",
        "purchase_time",
        "first_purchase",
        month_start(F.col("purchase_time")).alias("purchase_month"),
        month_start(F.col("first_purchase")).alias("cohort_month"),
        months_between_index(month_start(F.col("purchase_time")), month_start(F.col("first_purchase"))).alias(
            "cohort_index"
        ),
        (F.dayofmonth("purchase_time") - F.dayofmonth("first_purchase")).cast("int").alias("day_offset"),
    )


def cohort_index_orders(lines: DataFrame) -> DataFrame:
    """Each order of a known customer with its cohort month and cohort index.

    An order is a (customer, order id) pair and happens at its earliest line.
    Lines are reduced to orders first.  Each customer's first purchase is stored
    before it is joined back, so that Spark can split a customer with many orders.
    """
    orders = materialize(customer_lines(lines).groupBy("customer_id", "order_id").agg(F.min("purchase_time").alias("purchase_time")))
    first = materialize(orders.groupBy("customer_id").agg(month_start(F.min("purchase_time")).alias("cohort_month")))
    return orders.join(first, "customer_id").select(
        "customer_id", "order_id", "purchase_time", "cohort_month",
        months_between_index(month_start(F.col("purchase_time")), F.col("cohort_month")).alias("cohort_index"))
