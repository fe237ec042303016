"""Reports across the shop tables: sellers, routes, payments, what customer classes buy, and broken references.

Order lines, payments and reviews are reduced to the orders (or products) that
they belong to before they are joined, so repeated rows never multiply and a
hot seller or product is one row per order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.labels import satisfaction_level
from retentio.operators.ranking import group_quantiles
from retentio.operators.shop import line_revenue
from retentio.session import materialize


def _review_sums(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))


def _mean_score() -> Column:
    return F.try_divide(F.sum("score"), F.sum("scores")).cast("double")


def seller_scorecard(sellers: DataFrame, order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, lines, revenue and mean review score of every seller, also without sales.

    A review counts once for each seller of its order, however many lines they have in it.
    """
    per_order = order_lines.groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("v"))
    sold = per_order.join(_review_sums(reviews), "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines"), F.sum("v").cast("decimal(38,2)").alias("revenue"), _mean_score().alias("rating"))
    none = F.lit(0).cast("long")
    return sellers.join(sold, "seller_id", "left").select(
        "seller_id", "location_id", F.coalesce("orders", none).alias("orders"), F.coalesce("lines", none).alias("lines"), "revenue", "rating",
        F.when(F.col("rating").isNotNull(), satisfaction_level(F.col("rating"))).alias("satisfaction_level"))


def class_category_sales(classes: DataFrame, purchases: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Buying accounts, lines and revenue per customer class and product category.

    ``classes`` is the result of ``customer_classes``; payments decide the class only.
    """
    buyers = purchases.join(classes.select(F.col("id").alias("customer_id"), "customer_class"), "customer_id").select(
        "order_id", "customer_id", "customer_class")
    per_product = order_lines.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum(line_revenue()).alias("v"))
    bought = per_product.join(products.select("product_id", "category"), "product_id").join(buyers, "order_id")
    per_account = bought.groupBy("customer_class", "category", "customer_id").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    return per_account.groupBy("customer_class", "category").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("n").alias("lines"), F.sum("v").cast("decimal(38,2)").alias("revenue"))


#: Every reference between the shop tables: referring table and column, then the table and column it points to.
REFERENCES = (
    ("accounts", "location_id", "locations", "location_id"),
    ("sellers", "location_id", "locations", "location_id"),
    ("purchases", "customer_id", "accounts", "id"),
    ("order_lines", "order_id", "purchases", "order_id"),
    ("payments", "order_id", "purchases", "order_id"),
    ("reviews", "order_id", "purchases", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "seller_id", "sellers", "seller_id"),
)


def relations_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference: all rows, those without a value and those whose value exists nowhere on the other side.

    Each column is reduced to its distinct values and their counts before it is compared.
    """
    def check(table: str, column: str, other: str, key: str) -> DataFrame:
        used = tables[table].groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[other].select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
        value = F.col("value")
        return used.join(known, "value", "left").agg(
            rows(F.lit(True)).alias("total"), rows(value.isNull()).alias("missing"), rows(value.isNotNull() & F.col("known").isNull()).alias("unmatched"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "total", "missing", "unmatched")

    return reduce(DataFrame.unionByName, [check(*r) for r in REFERENCES])


def order_payment_check(purchases: DataFrame, order_lines: DataFrame, payments: DataFrame) -> DataFrame:
    """What every order costs, what was paid and the difference, for every order id of the three tables."""
    none = F.lit(0).cast("decimal(38,2)")
    parts = [
        purchases.select("order_id", "status"),
        order_lines.groupBy("order_id").agg(F.sum(line_revenue()).cast("decimal(38,2)").alias("due")),
        payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(38,2)").alias("paid")),
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return every.groupBy("order_id").agg(
        F.max("status").alias("status"), F.coalesce(F.sum("due").cast("decimal(38,2)"), none).alias("due"),
        F.coalesce(F.sum("paid").cast("decimal(38,2)"), none).alias("paid"),
    ).withColumn("balance", (F.col("paid") - F.col("due")).cast("decimal(38,2)"))


def delivery_by_route(
    purchases: DataFrame, accounts: DataFrame, order_lines: DataFrame, sellers: DataFrame, locations: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Delivery times and mean review score from each seller state to each buyer state.

    An order counts once per pair of states.
    """
    states = locations.select("location_id", F.lower(F.rtrim("state")).alias("state"))
    took = F.timestamp_diff("MICROSECOND", F.col("purchase_date"), F.col("delivered_at"))
    buyer = accounts.join(states, "location_id", "left").select(F.col("id").alias("customer_id"), F.col("state").alias("buyer_state"))
    seller = sellers.join(states, "location_id", "left").select("seller_id", F.col("state").alias("seller_state"))
    orders = purchases.where("delivered_at >= purchase_date").select("order_id", "customer_id", (took / 86_400_000_000).alias("days"))
    orders = orders.join(buyer, "customer_id", "left").join(_review_sums(reviews), "order_id", "left")
    # Stored, so that Spark can split the join with the sellers for one that most orders have.
    sold = materialize(order_lines.select("order_id", "seller_id").distinct())
    sent = sold.join(seller, "seller_id", "left").select("order_id", "seller_state").distinct()
    trips = materialize(orders.join(sent, "order_id").select("seller_state", "buyer_state", "days", "score", "scores"))
    route = ["seller_state", "buyer_state"]
    times = group_quantiles(trips, route, "days", {"median_days": 0.5, "p90_days": 0.9}).toDF("s", "b", "median_days", "p90_days")
    totals = trips.groupBy(*route).agg(F.count(F.lit(1)).alias("orders"), _mean_score().alias("rating"))
    return totals.join(times, F.col("seller_state").eqNullSafe(F.col("s")) & F.col("buyer_state").eqNullSafe(F.col("b"))).select(
        *route, "orders", "median_days", "p90_days", "rating")
