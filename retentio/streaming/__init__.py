"""Structured Streaming jobs: continuous ingest, merges and maintained aggregates.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
started again at any time; inputs are file streams.  Append-only outputs use
Spark's file sink, which commits each micro-batch exactly once.  The other
outputs are logs: each micro-batch commits one folder, and a replayed batch is
skipped.  What earlier batches hold is read from the log, narrowed to the keys of
the batch, so the jobs keep no streaming state and never shuffle a static table.

A log also knows which query, and so which checkpoint, wrote each batch.  If a
checkpoint is lost, a new one starts over under keys of its own.  Sign-ups,
greetings and the audit history then go on, as they recognise what is already
stored.  Sums would count it twice, so those jobs refuse to start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retentio.sources import store

#: Batches per query before their keys would meet those of the next query.
_BATCHES = 10**12
#: Batches after which a log is folded into a snapshot.
FOLD_AFTER = 50
SNAPSHOTS = "_snapshots"


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def trigger_options(available_now: bool = True, every: str | None = None) -> dict:
    if every:
        return {"processingTime": every}
    return {"availableNow": True}


def start(feed: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str, every: str | None) -> StreamingQuery:
    """Run ``each`` on every micro-batch of ``feed``."""
    return feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(**trigger_options(every=every)).start()


def log_key(batch: DataFrame, root: str, batch_id: int) -> tuple[int, bool]:
    """Key of a micro-batch in the log at ``root``, and whether another query wrote to the log before."""
    spark = batch.sparkSession
    number = store.writer_number(spark, root, spark.sparkContext.getLocalProperty("sql.streaming.queryId"))
    return number * _BATCHES + batch_id, number > 0


def read_log(spark: SparkSession, root: str, schema: T.StructType, below: int | None = None) -> DataFrame:
    """Everything committed to a log (before key ``below``): its newest snapshot and the batches after it."""
    covered, folders = -1, []
    for covered, snapshot in store.committed_batches(spark, f"{root.rstrip('/')}/{SNAPSHOTS}", below=below)[-1:]:
        folders.append(snapshot)
    folders += [f for _, f in store.committed_batches(spark, root, after=covered, below=below)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append(rows: DataFrame, root: str, key: int, combine: Callable[[DataFrame], DataFrame] = lambda log: log, fold_after: int = FOLD_AFTER) -> None:
    """Commit ``rows`` to a log; every ``fold_after`` batches, write all of it so far as a snapshot.

    ``combine`` may shorten a snapshot, such as by adding up increments.  Nothing
    is removed: readers skip the batches that a snapshot covers.
    """
    spark = rows.sparkSession
    store.commit_batch(rows, root, key)
    snapshots = f"{root.rstrip('/')}/{SNAPSHOTS}"
    covered = max([k for k, _ in store.committed_batches(spark, snapshots)], default=-1)
    if len(store.committed_batches(spark, root, after=covered)) >= fold_after:
        store.commit_batch(combine(read_log(spark, root, rows.schema)), snapshots, key)


def require_checkpoint(spark: SparkSession, written: bool, out: str, checkpoint: str) -> None:
    """Refuse to continue an output from a checkpoint that did not write it."""
    if written and not store.exists(spark, f"{checkpoint.rstrip('/')}/metadata"):
        raise ValueError(f"{out} already has results, but {checkpoint} is new: it would add them again. Start with a new output.")


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a file-sink folder; Spark uses the sink's log, so only committed files are read."""
    return spark.read.schema(schema).parquet(path)
