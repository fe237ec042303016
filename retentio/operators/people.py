"""Everything about a list of people, without computing it for everybody else.

The list narrows accounts, then orders, then each table of orders' details, before
anything is joined or added up.  Only the mean revenue, which priority is
measured against, covers all buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.labels import satisfaction_level
from retentio.operators import shop
from retentio.session import materialize


def people_lookup(
    people: DataFrame, accounts: DataFrame, purchases: DataFrame, order_lines: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per distinct ``unique_id`` of ``people``, known or not.

    order_id and status of the latest order, priority, number and sum of the
    payments, and mean review score with its level; NULL where there is nothing.
    A person's row does not depend on who else is on the list.
    """
    wanted = people.select("unique_id").distinct()
    theirs = accounts.join(wanted, "unique_id", "left_semi")
    # Stored: read by every part below.
    orders = materialize(shop.account_orders(theirs, purchases))
    keys = orders.select("unique_id", "order_id")

    latest = orders.groupBy("unique_id").agg(
        F.max_by(F.struct("order_id", "status"), F.struct("purchase_date", "order_id")).alias("latest"))
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"))
    paid = keys.join(paid, "order_id").groupBy("unique_id").agg(F.sum("n").alias("payments"), F.sum("v").alias("paid"))
    rated = reviews.groupBy("order_id").agg(F.sum("review_score").alias("s"), F.count("review_score").alias("c"))
    rated = keys.join(rated, "order_id").groupBy("unique_id").agg(
        F.try_divide(F.sum("s"), F.sum("c")).cast("double").alias("rating"), F.lit(True).alias("reviewed"))
    revenue = materialize(shop.customer_revenue(accounts, purchases, order_lines))
    found = wanted
    for part in (latest, paid, rated, revenue):
        found = found.join(part, "unique_id", "left")
    return found.select(
        "unique_id", "latest.order_id", "latest.status", shop.priority_label(revenue).alias("priority"),
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), F.col("paid").cast("decimal(38,2)").alias("paid"), "rating",
        F.when(F.col("reviewed"), satisfaction_level(F.col("rating"))).alias("satisfaction_level"))
