"""Per-key aggregates maintained as orders, order lines and reviews arrive.

Each micro-batch is reduced to what it adds per person, and only that is
committed; the current table is the sum over the log.  People are looked up with
the batch's own orders and accounts.  Late rows are counted in their own month or
person, never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentio import streaming
from retentio.functions.dates import month_start
from retentio.functions.labels import satisfaction_level
from retentio.sources import store
from retentio.sources.schemas import ORDER_LINES, PURCHASES, REVIEWS

OCCASION = T.StructType([T.StructField("unique_id", T.StringType()), T.StructField("purchase_date", T.TimestampNTZType())])
REVENUE = T.StructType([T.StructField("unique_id", T.StringType()), T.StructField("revenue", T.DecimalType(38, 2))])
SCORES = T.StructType([
    T.StructField("unique_id", T.StringType()), T.StructField("score", T.LongType()), T.StructField("scores", T.LongType()),
])


def _start(spark: SparkSession, schema: T.StructType, landing: str, out_root: str, checkpoint: str, every: str | None,
           added: Callable[[DataFrame, int], DataFrame], combine: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    streaming.require_checkpoint(spark, bool(store.committed_batches(spark, out_root)), out_root, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        key, _ = streaming.log_key(batch, out_root, batch_id)
        batch = batch.cache()
        try:
            streaming.append(added(batch, key), out_root, key, combine)
        finally:
            batch.unpersist()

    return streaming.start(spark.readStream.schema(schema).parquet(landing), each, checkpoint, every)


def _people_of(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """``orders`` with the person of each; the accounts are narrowed to theirs, which Spark can broadcast."""
    asked = orders.select("customer_id").distinct()
    return accounts.select(F.col("id").alias("customer_id"), "unique_id").join(asked, "customer_id", "left_semi").join(orders, "customer_id")


def _per_person(per_order: DataFrame, accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    orders = purchases.select("order_id", "customer_id").join(per_order.select("order_id"), "order_id", "left_semi")
    return _people_of(accounts, orders).join(per_order, "order_id").groupBy("unique_id")


def start_monthly_counts(spark: SparkSession, accounts: DataFrame, landing: str, out_root: str, checkpoint: str,
                         every: str | None = None) -> StreamingQuery:
    """Distinct (person, purchase time) occasions, from a stream of purchases."""
    def added(batch: DataFrame, key: int) -> DataFrame:
        found = _people_of(accounts, batch.select("customer_id", "purchase_date")).select(*OCCASION.fieldNames()).distinct()
        known = streaming.read_log(spark, out_root, OCCASION, below=key).join(found, OCCASION.fieldNames(), "left_semi")
        return found.join(known, OCCASION.fieldNames(), "left_anti")

    return _start(spark, PURCHASES, landing, out_root, checkpoint, every, added, lambda log: log)


def monthly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Purchase occasions per month, by month."""
    month = month_start(F.col("purchase_date")).alias("purchase_month")
    return streaming.read_log(spark, out_root, OCCASION).groupBy(month).agg(F.count(F.lit(1)).alias("purchases")).orderBy("purchase_month")


def _summed_revenue(log: DataFrame) -> DataFrame:
    return log.groupBy("unique_id").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def start_revenue(spark: SparkSession, accounts: DataFrame, purchases: DataFrame, landing: str, out_root: str,
                  checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Revenue per person from a stream of order lines, with orders and accounts as static tables."""
    def added(batch: DataFrame, key: int) -> DataFrame:
        per_order = batch.groupBy("order_id").agg(F.sum(F.col("price") * F.col("items_no")).alias("v"))
        return _per_person(per_order, accounts, purchases).agg(F.sum("v").cast("decimal(38,2)").alias("revenue"))

    return _start(spark, ORDER_LINES, landing, out_root, checkpoint, every, added, _summed_revenue)


def revenue(spark: SparkSession, out_root: str) -> DataFrame:
    return _summed_revenue(streaming.read_log(spark, out_root, REVENUE))


def _summed_scores(log: DataFrame) -> DataFrame:
    return log.groupBy("unique_id").agg(F.sum("score").alias("score"), F.sum("scores").alias("scores"))


def start_satisfaction(spark: SparkSession, accounts: DataFrame, purchases: DataFrame, landing: str, out_root: str,
                       checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Review scores per person from a stream of reviews."""
    def added(batch: DataFrame, key: int) -> DataFrame:
        per_order = batch.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("scores"))
        return _per_person(per_order, accounts, purchases).agg(F.sum("score").alias("score"), F.sum("scores").alias("scores"))

    return _start(spark, REVIEWS, landing, out_root, checkpoint, every, added, _summed_scores)


def satisfaction(spark: SparkSession, out_root: str) -> DataFrame:
    """Truncated mean review score and level per person."""
    rating = F.when(F.col("scores") > 0, F.floor(F.col("score") / F.col("scores"))).cast("int")
    return _summed_scores(streaming.read_log(spark, out_root, SCORES)).select("unique_id", rating.alias("rating")).withColumn(
        "satisfaction_level", satisfaction_level(F.col("rating")))


def run_query(query: StreamingQuery) -> None:
    streaming.run(query)
