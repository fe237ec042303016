"""Jobs that change tables: sign-ups into accounts, repricing, deletes, the audit history
and the checked load of the shop tables.

Each change writes the next snapshot as a new version and appends one entry
for the statement to the history table.  The statement id is derived from
the job and the files it reads, and the history entry is committed once per
statement id, so a retry or a rerun never logs a statement twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import changes
from retentio.session import job_dir
from retentio.sources import store
from retentio.sources.schemas import AUDIT_STATEMENTS
from retentio.sources.shop_load import load_shop_tables
from retentio.sources.tables import read_table

# The standard instance of the delete: every order line whose id is a multiple of 100.
DELETE_EVERY = 100


def statement_id(job: str, *inputs: DataFrame) -> int:
    """Id of a statement, from the job name and the files it reads with their sizes and times.

    A rerun on the same files is the same statement; changed data makes a new one.
    """
    files = {f for df in inputs for f in df.inputFiles()}
    versions = store.file_versions(inputs[0].sparkSession, sorted(files))
    return int(hashlib.sha256("\0".join([job, *versions]).encode()).hexdigest()[:15], 16)


def history_root(spark: SparkSession) -> str:
    return job_dir(spark, "history")


def log_statement(spark: SparkSession, sid: int, target_table: str, change_rows: DataFrame) -> DataFrame:
    """Append the history entry of one statement (once per id); return that entry."""
    statement = spark.createDataFrame(
        [(sid, spark.sparkContext.sparkUser(), target_table)], "statement_id long, login_user string, target_table string"
    ).withColumn("issued_at", F.localtimestamp())
    entry = changes.audit_history(statement.select(*[f.name for f in AUDIT_STATEMENTS.fields]), change_rows)
    store.commit_batch(entry, history_root(spark), sid)
    return entry


def _accounts_and_signups(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "signups")


def add_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next accounts snapshot and the refused requests; log the insert."""
    accounts, signups = _accounts_and_signups(spark, data_dir)
    sid = statement_id("add_customers", accounts, signups)
    snapshot = store.store(changes.add_customers(accounts, signups), job_dir(spark, "accounts"))
    store.write_version(changes.rejected_customers(accounts, signups), job_dir(spark, "rejected_customers"))
    added = changes.added_customers(accounts, signups)
    log_statement(spark, sid, "accounts", changes.change_rows(sid, "after", added, "id"))
    return snapshot


def rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, signups = _accounts_and_signups(spark, data_dir)
    return changes.rejected_customers(accounts, signups)


def reprice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise every price by 20 percent as a new order_lines snapshot; log an update."""
    items = read_table(spark, data_dir, "order_lines")
    sid = statement_id("reprice_items", items)
    snapshot = store.store(changes.reprice_items(items, "1.20"), job_dir(spark, "order_lines_repriced"))
    keys = items.select("order_details_id")
    touched = changes.change_rows(sid, "before", keys, "order_details_id").unionByName(
        changes.change_rows(sid, "after", keys, "order_details_id")
    )
    log_statement(spark, sid, "order_lines", touched)
    return snapshot


def delete_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the lines whose id is a multiple of 100 as a new snapshot; log the delete."""
    items = read_table(spark, data_dir, "order_lines")
    target = F.col("order_details_id") % DELETE_EVERY == 0
    sid = statement_id("delete_items", items)
    snapshot = store.store(changes.delete_items(items, target), job_dir(spark, "order_lines_deleted"))
    removed = changes.removed_items(items, target).select("order_details_id")
    log_statement(spark, sid, "order_lines", changes.change_rows(sid, "before", removed, "order_details_id"))
    return snapshot


def remove_reloaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the order lines that were loaded again under a new id; store them apart and log the delete."""
    items = read_table(spark, data_dir, "order_lines")
    sid = statement_id("remove_reloaded_lines", items)
    snapshot = store.store(changes.without_reloads(items), job_dir(spark, "order_lines_loaded_once"))
    removed = store.store(items.exceptAll(snapshot), job_dir(spark, "order_lines_reloaded"))
    log_statement(spark, sid, "order_lines", changes.change_rows(sid, "before", removed, "order_details_id"))
    return snapshot


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the given statements; entries not yet in the history table are appended."""
    statements, touched = read_table(spark, data_dir, "audit_statements"), read_table(spark, data_dir, "audit_changes")
    history = changes.audit_history(statements, touched)
    root = job_dir(spark, "audit_history")
    logged = store.read_batches(spark, root, history.schema).select("statement_id")
    store.commit_batch(history.join(logged, "statement_id", "left_anti"), root, statement_id("audit_history", statements, touched))
    return history


def shop_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_shop_tables(spark, data_dir, job_dir(spark, "shop"))
