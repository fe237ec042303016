"""Checked load of the shop tables: declared schemas, key checks, a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.session import job_dir
from retentio.sources import store
from retentio.sources.schemas import SHOP_KEYS
from retentio.sources.tables import read_table

MISSING_KEY, REPEATED_KEY = "missing key", "repeated key"


def split_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(loaded, rejected with reason): rows with a NULL or repeated key are rejected, all copies.

    Repeats are found by counting keys with a map-side aggregation; the few
    repeated keys are stored as a table and then joined back.  Spark reads the
    table's size from its files, so it broadcasts few keys instead of shuffling
    all rows; with many keys, adaptive execution splits one that holds many rows.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = store.store(
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key),
        job_dir(df.sparkSession, "repeated_keys"),
    )
    loaded = keyed.join(repeated, key, "left_anti").select(*df.columns)
    rejected = (
        df.where(F.col(key).isNull()).withColumn("reason", F.lit(MISSING_KEY))
        .unionByName(keyed.join(repeated, key, "left_semi").select(*df.columns).withColumn("reason", F.lit(REPEATED_KEY)))
    )
    return loaded, rejected


def load_shop_tables(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Load the eight shop tables; return table_name, rows_in, rows_loaded, rows_rejected.

    Each loaded table is written as a new version under ``out_root/<table>``
    and the rejected rows (as JSON text, with table name and reason) under
    ``out_root/quarantine``.
    """
    summaries = []
    quarantined = []
    for name, key in SHOP_KEYS.items():
        df = read_table(spark, data_dir, name)
        if key is None:
            loaded, rejected = df, None
        else:
            loaded, rejected = split_by_key(df, key)
        stored = store.store(loaded, f"{out_root}/{name}")
        if rejected is not None:
            quarantined.append(
                rejected.select(
                    F.lit(name).alias("table_name"), "reason",
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"),
                )
            )
        summaries.append((name, df, stored))
    quarantine = None
    if quarantined:
        q = quarantined[0]
        for part in quarantined[1:]:
            q = q.unionByName(part)
        quarantine = store.store(q, f"{out_root}/quarantine")
    rows = []
    for name, df, stored in summaries:
        n_loaded = stored.agg(F.count(F.lit(1))).scalar()
        if quarantine is not None:
            n_rej = quarantine.where(F.col("table_name") == name).agg(F.count(F.lit(1))).scalar()
        else:
            n_rej = F.lit(0).cast("long")
        rows.append(df.agg(F.count(F.lit(1)).alias("rows_in")).select(
            F.lit(name).alias("table_name"), "rows_in", n_loaded.alias("rows_loaded"), n_rej.alias("rows_rejected")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
