"""Continuous audit history from streams of statements and their touched rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentio import streaming
from retentio.operators.changes import audit_history
from retentio.sources.schemas import AUDIT_CHANGES, AUDIT_STATEMENTS

HISTORY = T.StructType([
    T.StructField("statement_id", T.LongType()), T.StructField("login_user", T.StringType()),
    T.StructField("change_date", T.DateType()), T.StructField("action", T.StringType()),
])


def start(
    spark: SparkSession,
    statements_landing: str,
    changes_landing: str,
    out_root: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the history of each micro-batch's statements.

    The two feeds are read as one stream, so a statement and its touched rows
    that arrive together are processed in the same micro-batch (what the
    feed must guarantee).  The history needs no state: each batch is reduced per
    statement and committed under its key, so a replayed batch is not added twice.
    A new checkpoint reads old statements again and leaves out those on record.
    """
    statements = spark.readStream.schema(AUDIT_STATEMENTS).parquet(statements_landing).withColumn("_kind", F.lit("s"))
    touched = spark.readStream.schema(AUDIT_CHANGES).parquet(changes_landing).withColumn("_kind", F.lit("c"))
    feed = statements.unionByName(touched, allowMissingColumns=True)

    def append(batch: DataFrame, batch_id: int) -> None:
        key, resumed = streaming.log_key(batch, out_root, batch_id)
        batch = batch.cache()
        try:
            s = batch.where(F.col("_kind") == "s").select(*AUDIT_STATEMENTS.fieldNames())
            c = batch.where(F.col("_kind") == "c").select(*AUDIT_CHANGES.fieldNames())
            if resumed:
                s = s.join(streaming.read_log(spark, out_root, HISTORY, below=key).select("statement_id"), "statement_id", "left_anti")
            streaming.append(audit_history(s, c), out_root, key)
        finally:
            batch.unpersist()

    return streaming.start(feed, append, checkpoint, every)


def history(spark: SparkSession, out_root: str) -> DataFrame:
    return streaming.read_log(spark, out_root, HISTORY)


def run_available(spark, statements_landing, changes_landing, out_root, checkpoint) -> None:
    streaming.run(start(spark, statements_landing, changes_landing, out_root, checkpoint))
