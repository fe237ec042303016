"""Shop analyses over accounts, purchases, order lines, payments, reviews and the catalogue.

A person (``unique_id``) may own several accounts (``id``); orders point to
accounts.  Per-person results aggregate over all of a person's accounts,
except the payment classes, which rank accounts.

Scale notes.  Order lines, payments and reviews are first reduced to one row
per order, so the large tables never meet the account join and a hot seller
or product costs nothing extra.  Accounts are joined to purchases before the
order-level tables, so the one join that can meet a hot account runs on the
smaller input, where adaptive execution splits it.  Global ranks and the
next-order lookup use exact positions from a range-partitioned sort instead
of windows that would put one person, or everything, in a single task.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions.dates import month_start
from retentio.functions.scalars import scalars
from retentio.functions.labels import (
    HIGH_PRIORITY,
    LOW_PRIORITY,
    payment_class,
    same_text,
    satisfaction_level,
)
from retentio.operators.ranking import ntile, ntiles
from retentio.operators.ranking_sql import BUCKETS, SUCCESSORS, bucketed
from retentio.session import materialize


def line_revenue() -> Column:
    return F.col("price") * F.col("items_no")


def account_orders(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Orders of known accounts: unique_id, customer_id, order_id, purchase_date, status."""
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    return acc.join(purchases.select("order_id", "customer_id", "purchase_date", "status"), "customer_id")


def customer_order_lines(accounts: DataFrame, purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Every order line with its order and the ordering account."""
    orders = account_orders(accounts, purchases)
    return orders.join(order_lines, "order_id").select(
        "order_details_id", "order_id", "customer_id", "unique_id", "purchase_date", "status",
        "product_id", "seller_id", "price", "items_no",
    )


def order_totals(order_lines: DataFrame) -> DataFrame:
    """Per order: line count and revenue (sum of price x items, NULL products ignored)."""
    return order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(line_revenue()).alias("revenue")
    )


def customer_revenue(accounts: DataFrame, purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Revenue per person with at least one joined line; NULL when every product is NULL."""
    per_account = (
        purchases.select("order_id", "customer_id")
        .join(order_totals(order_lines), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    return acc.join(per_account, "customer_id").groupBy("unique_id").agg(F.sum("revenue").alias("revenue"))


def people(accounts: DataFrame) -> DataFrame:
    return accounts.select("unique_id").distinct()


def priority_label(revenue: DataFrame) -> Column:
    """High Priority Customer when revenue is strictly above the mean revenue of buying people.

    ``revenue`` is the one-row-per-buyer table the label is computed against;
    the returned expression reads the ``revenue`` column of the rows it is
    applied to.  The mean is compared exactly, as revenue x buyers > total
    revenue, with the two totals read as scalar subqueries.
    """
    stats = scalars(revenue.agg(F.sum("revenue").alias("_total"), F.count("revenue").alias("_buyers")))
    high = F.col("revenue") * stats["_buyers"] > stats["_total"]
    return F.when(F.coalesce(high, F.lit(False)), F.lit(HIGH_PRIORITY)).otherwise(F.lit(LOW_PRIORITY))


def customer_priority(accounts: DataFrame, purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Priority label of every person (see ``priority_label``); people who never bought are low."""
    revenue = materialize(customer_revenue(accounts, purchases, order_lines))
    return people(accounts).join(revenue, "unique_id", "left").select(
        "unique_id", priority_label(revenue).alias("priority")
    )


def customer_payments(accounts: DataFrame, purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment row on any account of each person, repeats kept."""
    return account_orders(accounts, purchases).select("order_id", "unique_id").join(payments, "order_id").select(
        "unique_id", "order_id", "payment_seq", "payment_type", "installments", "payment_value"
    )


def customer_satisfaction(
    accounts: DataFrame,
    purchases: DataFrame,
    reviews: DataFrame,
    level: str | None = None,
) -> DataFrame:
    """Truncated integer mean review score per person and its level, optionally one level only."""
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_c")
    )
    per_account = (
        purchases.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    )
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    per_person = acc.join(per_account, "customer_id").groupBy("unique_id").agg(
        F.sum("_s").alias("_s"), F.sum("_c").alias("_c")
    )
    rated = per_person.select(
        "unique_id",
        F.when(F.col("_c") > 0, F.floor(F.col("_s") / F.col("_c"))).cast("int").alias("rating"),
    ).withColumn("satisfaction_level", satisfaction_level(F.col("rating")))
    if level is not None:
        rated = rated.where(same_text(F.col("satisfaction_level"), level))
    return rated


def order_info(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per person, the latest order (by purchase_date, then order_id) and its status.

    The latest order is taken per account first (a map-side ``max_by``), so
    an account with a large share of the orders is one row before any join;
    then per person over their accounts.  People without orders get NULLs.
    """
    def latest(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.max_by(F.struct("order_id", "status"), F.struct("purchase_date", "order_id")).alias("_o"),
            F.max(F.struct("purchase_date", "order_id")).alias("_k"),
        )

    per_account = latest(purchases.select("customer_id", "order_id", "purchase_date", "status"), "customer_id")
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    joined = acc.join(per_account, "customer_id", "left")
    per_person = joined.groupBy("unique_id").agg(F.max_by(F.col("_o"), F.col("_k")).alias("_o"))
    return per_person.select("unique_id", F.col("_o.order_id").alias("order_id"), F.col("_o.status").alias("status"))


def order_status(keys: DataFrame, purchases: DataFrame) -> DataFrame:
    """Status of each distinct order id in ``keys`` (column order_id); NULL when unknown."""
    wanted = keys.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return wanted.join(purchases.select("order_id", "status"), "order_id", "left")


def customers_by_state(accounts: DataFrame, locations: DataFrame, state: str) -> DataFrame:
    """Accounts located in ``state`` (case and trailing spaces ignored, accents kept)."""
    places = locations.where(same_text(F.col("state"), state)).select("location_id")
    return accounts.join(places, "location_id", "left_semi").select(*accounts.columns)


def expensive_sellers(sellers: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sellers with a line priced above the mean of distinct (product, price) pairs of known products."""
    priced = order_lines.where(F.col("price").isNotNull())
    pairs = priced.select("product_id", "price").distinct().join(products.select("product_id"), "product_id", "left_semi")
    stats = scalars(pairs.agg(F.sum("price").alias("_total"), F.count(F.lit(1)).alias("_pairs")))
    dear = (
        priced.where(F.col("price") * stats["_pairs"] > stats["_total"])
        .select("seller_id")
        .distinct()
    )
    return sellers.join(dear, "seller_id", "left_semi").select("seller_id", "location_id").distinct()


def subcategories_in_price_range(
    products: DataFrame, order_lines: DataFrame, low: Decimal | float | str, high: Decimal | float | str
) -> DataFrame:
    """Distinct subcategories of products sold at a unit price within [low, high]."""
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    sold = order_lines.where(F.col("price").between(lo, hi)).select("product_id").distinct()
    return products.join(sold, "product_id", "left_semi").select("subcategory").distinct()


def _sold_products(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    per_product = order_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return products.select("product_id", "category", "subcategory").join(per_product, "product_id")


def category_rollup(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Item lines per (category, subcategory), per category (level 1) and in total (level 3)."""
    return _sold_products(products, order_lines).rollup("category", "subcategory").agg(
        F.sum("_n").cast("long").alias("items"), F.grouping_id().cast("int").alias("level")
    )


def _category_slot(categories: Sequence[str]) -> Column:
    """1-based place of the row's category in ``categories`` (0 when not listed).

    Pivoting on the place rather than the name keeps categories that differ
    only in letter case apart, since column names ignore case.
    """
    return F.array_position(F.array(*[F.lit(c) for c in categories]), F.col("category")).cast("int")


def category_item_pivot(products: DataFrame, order_lines: DataFrame, categories: Sequence[str]) -> DataFrame:
    """One row: item lines per listed category, 0 for a category with no sales."""
    slots = list(range(1, len(categories) + 1))
    sold = _sold_products(products, order_lines).withColumn("_slot", _category_slot(categories))
    counts = sold.groupBy().pivot("_slot", slots).agg(F.sum("_n"))
    return counts.select(*[F.coalesce(F.col(str(i)), F.lit(0)).cast("long").alias(c) for i, c in zip(slots, categories)])


def subcategory_lists(products: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Each listed category's distinct subcategories, sorted, side by side by position."""
    slots = list(range(1, len(categories) + 1))
    distinct = (
        products.withColumn("_slot", _category_slot(categories))
        .where((F.col("_slot") > 0) & F.col("subcategory").isNotNull())
        .select("_slot", "subcategory")
        .distinct()
    )
    numbered = distinct.withColumn(
        "position", F.row_number().over(Window.partitionBy("_slot").orderBy("subcategory"))
    )
    lists = numbered.groupBy("position").pivot("_slot", slots).agg(F.first("subcategory"))
    return lists.select(F.col("position").cast("int"), *[F.col(str(i)).alias(c) for i, c in zip(slots, categories)])


#: Orders in buckets of the order (person, time, order id).
ORDER_BUCKETS = bucketed("orders", "unique_id, purchase_date, order_id")

#: Each order that has a successor in its person's time order, with the gap in 30-day months, at least one.
INTERVALS = f"""
SELECT key.unique_id, key.purchase_date, next.purchase_date AS next_purchase,
  int(greatest(1, datediff(next.purchase_date, key.purchase_date) div 30)) AS interval_months
FROM ({SUCCESSORS}) WHERE next.unique_id = key.unique_id"""


def purchase_intervals(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each order that has a successor in its person's time order, with the gap in 30-day months.

    All orders are sorted by (person, time, order id) in buckets, and each
    bucket's first order is handed to the bucket before.  A person with a huge
    share of the orders is spread over many buckets rather than one window task,
    and the orders are shuffled once.
    """
    orders, spark = account_orders(accounts, purchases), accounts.sparkSession
    placed = materialize(spark.sql(f"WITH orders AS (SELECT * FROM {{orders}}), {ORDER_BUCKETS} SELECT key, bucket FROM placed", orders=orders))
    return spark.sql(f"WITH placed AS (SELECT * FROM {{placed}}), {BUCKETS} {INTERVALS}", placed=placed)


def purchase_months(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per distinct (person, purchase time), showing the month of the purchase."""
    pairs = account_orders(accounts, purchases).select("unique_id", "purchase_date").distinct()
    return pairs.select("unique_id", month_start(F.col("purchase_date")).alias("purchase_month"))


def monthly_purchase_counts(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Distinct person purchase occasions per month, by month."""
    return (
        purchase_months(accounts, purchases)
        .groupBy("purchase_month")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .orderBy("purchase_month")
    )


def customer_classes(accounts: DataFrame, purchases: DataFrame, payments: DataFrame) -> DataFrame:
    """Accounts in thirds by total payments: Class A top, Class B middle, Class C bottom."""
    per_order = payments.groupBy("order_id").agg(F.sum("payment_value").alias("_v"))
    per_account = (
        purchases.select("order_id", "customer_id")
        .join(per_order, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("_v").alias("purchase"))
    )
    acc = accounts.select("id", "gender", "age")
    paid = acc.join(per_account, acc["id"] == per_account["customer_id"]).select("id", "gender", "age", "purchase")
    tiled = ntile(paid, [F.col("purchase").asc_nulls_first(), F.col("id").asc()], 3, "_tile")
    return tiled.select("id", "gender", "age", "purchase", payment_class(F.col("_tile")).alias("customer_class"))


def class_report_order() -> list[Column]:
    """Biggest payer first, NULL purchase last, equal purchases by id."""
    return [F.col("purchase").desc_nulls_last(), F.col("id").asc()]


def _since_literal(since: str | dt.date | dt.datetime) -> Column:
    return F.lit(str(since)).cast("timestamp_ntz")


def rfm_window_metrics(
    accounts: DataFrame,
    purchases: DataFrame,
    order_lines: DataFrame,
    since: str | dt.date | dt.datetime,
) -> DataFrame:
    """Per person over lines of orders placed on or after ``since``.

    recency = calendar days from the last kept order to a snapshot one day
    after the latest order of the whole purchases table; frequency = kept
    lines; monetary = sum of price x items.
    """
    snapshot = scalars(purchases.agg((F.max("purchase_date") + F.expr("INTERVAL 1 DAY")).alias("_snapshot")))["_snapshot"]
    kept = purchases.where(F.col("purchase_date") >= _since_literal(since)).select(
        "order_id", "customer_id", "purchase_date"
    )
    per_account = (
        kept.join(order_totals(order_lines), "order_id")
        .groupBy("customer_id")
        .agg(F.max("purchase_date").alias("_last"), F.sum("n_lines").alias("_n"), F.sum("revenue").alias("_m"))
    )
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    per_person = acc.join(per_account, "customer_id").groupBy("unique_id").agg(
        F.max("_last").alias("_last"), F.sum("_n").alias("frequency"), F.sum("_m").alias("monetary")
    )
    return per_person.select(
        "unique_id",
        F.datediff(snapshot, F.col("_last")).cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        "monetary",
    )


def rfm_segmentation(metrics: DataFrame) -> DataFrame:
    """Equal-count quarters: r by recency descending, f and m ascending; segment digits and score.

    The metrics are stored once; the three tiles come from exact positions in
    one ranking pass over them, ties broken by unique_id, and the metric
    values come back with the tiles, one row per person.
    """
    return _segments(materialize(metrics))


def _segments(metrics: DataFrame) -> DataFrame:
    """``rfm_segmentation`` over metrics that are already stored."""
    tiles = ntiles(
        metrics, "unique_id", {"r": ("recency", True), "f": ("frequency", False), "m": ("monetary", False)}, 4
    )
    return tiles.select(
        "unique_id", "recency", "frequency", "monetary", "r", "f", "m",
        F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string")).alias("rfm_segment"),
        (F.col("r") + F.col("f") + F.col("m")).cast("int").alias("rfm_score"),
    )


def accounts_with_state(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Accounts with the state of their location as stored; NULL when there is none."""
    return accounts.join(locations.select("location_id", "state"), "location_id", "left").select(
        *accounts.columns, "state"
    )


def order_facts(purchases: DataFrame, order_lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each purchases row with its order's line count, revenue and review sums.

    Lines and reviews are reduced to one row per order before the join, so the
    three tables meet in one shuffle on order_id; orders without lines or
    reviews keep NULLs there.  Repeated purchases rows stay repeated, as they
    do in every per-person measure built from purchases.
    """
    per_order_reviews = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_s"), F.count("review_score").alias("_c"), F.count(F.lit(1)).alias("_r")
    )
    return (
        purchases.select("order_id", "customer_id", "purchase_date", "status")
        .join(order_totals(order_lines), "order_id", "left")
        .join(per_order_reviews, "order_id", "left")
    )


def customer_scorecard(
    accounts: DataFrame,
    purchases: DataFrame,
    order_lines: DataFrame,
    reviews: DataFrame,
    since: str | dt.date | dt.datetime,
) -> DataFrame:
    """One row per person: revenue, priority, satisfaction, latest order and RFM segment.

    Each measure is the one of its own job (``customer_revenue``,
    ``customer_priority``, ``customer_satisfaction``, ``order_info``,
    ``rfm_segmentation``), but all of them come from one pass: orders with
    their totals and review sums (``order_facts``) are aggregated per account
    with conditional aggregates, then per person, and that profile is stored.
    So purchases, order lines and reviews are each read once (plus a
    one-column maximum of purchase dates for the RFM snapshot), however many
    measures use them.  Flags count the joined lines, reviews and kept
    orders, so a person without them gets NULL for that measure, as the
    inner joins of the single jobs would leave them out.
    """
    facts = order_facts(purchases, order_lines, reviews)
    kept = (F.col("purchase_date") >= _since_literal(since)) & F.col("n_lines").isNotNull()
    per_account = facts.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_r").alias("_r"),
        F.max_by(F.struct("order_id", "status"), F.struct("purchase_date", "order_id")).alias("_o"),
        F.max(F.struct("purchase_date", "order_id")).alias("_key"),
        F.max(F.when(kept, F.col("purchase_date"))).alias("_last"),
        F.sum(F.when(kept, F.col("n_lines"))).alias("_n"),
        F.sum(F.when(kept, F.col("revenue"))).alias("_m"),
        F.count(F.when(kept, F.lit(1))).alias("_k"),
    )
    acc = accounts.select(F.col("id").alias("customer_id"), "unique_id")
    profile = materialize(
        acc.join(per_account, "customer_id").groupBy("unique_id").agg(
            F.sum("revenue").alias("revenue"),
            F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_r").alias("_r"),
            F.max_by(F.col("_o"), F.col("_key")).alias("_o"),
            F.max("_last").alias("_last"), F.sum("_n").alias("_n"), F.sum("_m").alias("_m"), F.sum("_k").alias("_k"),
        )
    )
    snapshot = scalars(purchases.agg((F.max("purchase_date") + F.expr("INTERVAL 1 DAY")).alias("_snapshot")))["_snapshot"]
    metrics = profile.where(F.col("_k") > 0).select(
        "unique_id",
        F.datediff(snapshot, F.col("_last")).cast("int").alias("recency"),
        F.col("_n").cast("long").alias("frequency"),
        F.col("_m").alias("monetary"),
    )
    segments = _segments(metrics).select("unique_id", "rfm_segment")
    reviewed = F.col("_r") > 0
    rating = F.when(reviewed & (F.col("_c") > 0), F.floor(F.col("_s") / F.col("_c"))).cast("int")
    card = profile.select(
        "unique_id",
        "revenue",
        rating.alias("rating"),
        F.when(reviewed, satisfaction_level(rating)).alias("satisfaction_level"),
        F.col("_o.order_id").alias("order_id"),
        F.col("_o.status").alias("status"),
    )
    return (
        people(accounts)
        .join(card, "unique_id", "left")
        .join(segments, "unique_id", "left")
        .withColumn("priority", priority_label(profile))
        .select("unique_id", "revenue", "priority", "rating", "satisfaction_level", "order_id", "status", "rfm_segment")
    )
