"""Session helpers: a sensible builder and the shared folder for outputs.

Jobs that write tables or cut lineage need a folder that every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never invents a local one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "retentio", **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and a UTC clock.

    Extra ``conf`` entries (full Spark keys) are passed through unchanged.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    without one, from ``spark.sql.warehouse.dir``, where the session keeps its
    managed tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/_retentio"
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a folder that every executor can reach"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable, taking the folder from the session."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    Used where a result is read more than once (statistics first, then the
    rows): it is computed once, survives the loss of an executor, and holds
    no executor memory.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """DataFrames made inside remove their shuffle files as soon as an action on them ends.

    Otherwise the files stay until the driver collects garbage.  For jobs of
    several large steps that each store their result.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Folder below the shared folder where a named job keeps its tables."""
    return "/".join([shared_dir(spark), "retentio", *parts])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
