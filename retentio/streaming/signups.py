"""Sign-up feed: merge new accounts continuously, and greet every new account once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentio import streaming
from retentio.operators import changes
from retentio.sources.schemas import ACCOUNTS, SIGNUPS

ADDED = T.StructType(ACCOUNTS.fields + [T.StructField("seq", T.LongType())])
REFUSED = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()), T.StructField("reason", T.StringType())])
GREETING = T.StructType([T.StructField("id", T.StringType()), T.StructField("message", T.StringType())])


def _feed(spark: SparkSession, landing: str) -> DataFrame:
    return spark.readStream.schema(SIGNUPS).parquet(landing)


def start_merge(
    spark: SparkSession,
    accounts: DataFrame,
    landing: str,
    out_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert new ids from the feed into the accounts table, batch by batch.

    ``accounts`` is the starting table.  A batch adds the first request
    (lowest seq) of each id that neither the starting table nor an earlier
    batch holds, and refuses the rest with a reason.  A batch only sees the
    batches before it, so a replay after a restart reproduces, and then skips,
    the same commit.  Requests that a new checkpoint reads again are left out if
    their outcome is on record.
    """
    base_ids = accounts.select("id")
    added_root, refused_root = f"{out_root}/added", f"{out_root}/refused"

    def merge(batch: DataFrame, batch_id: int) -> None:
        key, resumed = streaming.log_key(batch, added_root, batch_id)
        earlier = streaming.read_log(spark, added_root, ADDED, below=key)
        if resumed:
            settled = earlier.select("seq").unionByName(streaming.read_log(spark, refused_root, REFUSED, below=key).select("seq"))
            batch = batch.join(settled.join(batch.select("seq"), "seq", "left_semi"), "seq", "left_anti")
        # Only known ids that occur in this batch matter.  Semi-joining the
        # known ids with the batch's ids lets Spark broadcast the batch side
        # (under its own size check), so the growing id set is scanned, not
        # shuffled, once per batch.
        asked = batch.select("id").where(F.col("id").isNotNull()).distinct()
        known = base_ids.unionByName(earlier.select("id")).join(asked, "id", "left_semi")
        added = changes.added_customers(known, batch).cache()
        try:
            refused = batch.join(added.select("seq"), "seq", "left_anti").select(
                "seq", "id",
                F.when(F.col("id").isNull(), F.lit(changes.MISSING_ID)).otherwise(F.lit(changes.ALREADY_EXISTS)).alias("reason"),
            )
            streaming.append(refused, refused_root, key)
            streaming.append(added.select(*ADDED.fieldNames()), added_root, key)
        finally:
            added.unpersist()

    return streaming.start(_feed(spark, landing), merge, checkpoint, every)


def merged_accounts(spark: SparkSession, accounts: DataFrame, out_root: str) -> DataFrame:
    """Current accounts: the starting table plus every committed addition."""
    added = streaming.read_log(spark, f"{out_root}/added", ADDED).select(*ACCOUNTS.fieldNames())
    return accounts.select(*ACCOUNTS.fieldNames()).unionByName(added)


def refused_requests(spark: SparkSession, out_root: str) -> DataFrame:
    return streaming.read_log(spark, f"{out_root}/refused", REFUSED)


def start_welcome(
    spark: SparkSession,
    accounts: DataFrame,
    landing: str,
    out: str,
    checkpoint: str,
    message: str = "Welcome",
    every: str | None = None,
) -> StreamingQuery:
    """One greeting per new id: each batch greets the ids nobody has seen yet.

    A batch greets every non-null id of the feed that neither ``accounts`` nor
    an earlier batch's greetings hold.  The batch's distinct ids are the small
    side: the known ids are semi-joined with them (Spark broadcasts the batch
    side under its own size check), so the accounts table is scanned for its
    id column, not shuffled, once per batch.  A batch only sees the batches before
    it, so a replay after a restart reproduces, and then skips, the same commit.
    """
    base_ids = accounts.select("id")

    def greet(batch: DataFrame, batch_id: int) -> None:
        key, _ = streaming.log_key(batch, out, batch_id)
        asked = batch.select("id").where(F.col("id").isNotNull()).distinct().cache()
        try:
            earlier = streaming.read_log(spark, out, GREETING, below=key).select("id")
            known = base_ids.unionByName(earlier).join(asked, "id", "left_semi")
            new = asked.join(known, "id", "left_anti").select("id", F.lit(message).alias("message"))
            streaming.append(new, out, key)
        finally:
            asked.unpersist()

    return streaming.start(_feed(spark, landing), greet, checkpoint, every)


def greetings(spark: SparkSession, out: str) -> DataFrame:
    """Every committed greeting."""
    return streaming.read_log(spark, out, GREETING)


def run_merge(spark, accounts, landing, out_root, checkpoint) -> None:
    streaming.run(start_merge(spark, accounts, landing, out_root, checkpoint))


def run_welcome(spark, accounts, landing, out, checkpoint, message: str = "Welcome") -> None:
    streaming.run(start_welcome(spark, accounts, landing, out, checkpoint, message))
