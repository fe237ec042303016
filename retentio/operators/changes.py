"""Table changes as new snapshots, and the audit history of changing statements.

Parquet tables are not updated in place: a change reads the current
snapshot and yields the next one, and the caller stores it as a new version.
Each statement also yields its change rows (statement_id, side, row_key):
``after`` rows for inserted keys, ``before`` rows for deleted keys, both for
updated keys.  The audit history turns change rows into one action per
statement, so a statement that touched nothing is still logged, with a NULL
action.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.functions.labels import ALREADY_EXISTS, DELETE, INSERT, MISSING_ID, UPDATE

ACCOUNT_COLUMNS = ("id", "unique_id", "gender", "age", "location_id", "created_at")


def first_requests(signups: DataFrame) -> DataFrame:
    """The lowest-seq request of every non-NULL id (one aggregation, no window over a hot id)."""
    cols = [c for c in signups.columns]
    best = signups.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min_by(F.struct(*cols), F.col("seq")).alias("_r")
    )
    return best.select("_r.*")


def added_customers(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Requests that become accounts: first request of an id that no account has yet."""
    new = first_requests(signups).join(accounts.select("id"), "id", "left_anti")
    return new.select(
        "id", "unique_id", "gender", "age", "location_id", F.col("signed_at").alias("created_at"), "seq"
    )


def add_customers(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """The next accounts snapshot: every account unchanged plus the added requests."""
    added = added_customers(accounts, signups).select(*ACCOUNT_COLUMNS)
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(added)


def rejected_customers(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Every request not added, with the reason."""
    added = added_customers(accounts, signups).select("seq")
    refused = signups.join(added, "seq", "left_anti")
    return refused.select(
        "seq", "id",
        F.when(F.col("id").isNull(), F.lit(MISSING_ID)).otherwise(F.lit(ALREADY_EXISTS)).alias("reason"),
    )


def reprice_items(items: DataFrame, factor: str | Decimal = "1.20") -> DataFrame:
    """Every line with price x factor, exact and unrounded (a decimal factor keeps every digit)."""
    f = F.lit(Decimal(str(factor)))
    return items.withColumn("price", F.col("price") * f)


def delete_items(items: DataFrame, target: Column | DataFrame, key: str = "order_details_id") -> DataFrame:
    """Lines not matched by ``target``: a predicate, or a table of keys.

    Rows whose predicate is unknown (NULL) stay, as a SQL DELETE keeps them.
    """
    if isinstance(target, DataFrame):
        return items.join(target.select(key).distinct(), key, "left_anti")
    return items.where(~F.coalesce(target, F.lit(False)))


def removed_items(items: DataFrame, target: Column | DataFrame, key: str = "order_details_id") -> DataFrame:
    if isinstance(target, DataFrame):
        return items.join(target.select(key).distinct(), key, "left_semi")
    return items.where(F.coalesce(target, F.lit(False)))


def without_reloads(items: DataFrame, key: str = "order_details_id") -> DataFrame:
    """One row of each set of rows that agree in every column but ``key``: the one with the lowest ``key``.

    NULL equals NULL.  Each task reduces its copies of a row before the shuffle, so
    one that was loaded a million times costs no more than any other.
    """
    others = [c for c in items.columns if c != key]
    return items.groupBy(*others).agg(F.min(key).alias(key)).select(*items.columns)


def change_rows(statement_id: int, side: str, keys: DataFrame, key: str) -> DataFrame:
    return keys.select(
        F.lit(statement_id).cast("long").alias("statement_id"),
        F.lit(side).alias("side"),
        F.col(key).cast("string").alias("row_key"),
    )


def audit_history(statements: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per statement: who, which day, and Update / Insert / Delete / NULL.

    Change rows are reduced per statement to two flags first, so a statement
    that touched millions of rows is one aggregate row.
    """
    flags = changes.groupBy("statement_id").agg(
        F.bool_or(F.col("side") == "before").alias("_before"),
        F.bool_or(F.col("side") == "after").alias("_after"),
    )
    b, a = F.coalesce(F.col("_before"), F.lit(False)), F.coalesce(F.col("_after"), F.lit(False))
    action = F.when(b & a, F.lit(UPDATE)).when(a, F.lit(INSERT)).when(b, F.lit(DELETE))
    return statements.join(flags, "statement_id", "left").select(
        "statement_id", "login_user", F.to_date("issued_at").alias("change_date"), action.alias("action")
    )
