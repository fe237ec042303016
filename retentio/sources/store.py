"""Written tables without deleting anything.

A table is a folder of versions.  Each write goes to a fresh version folder
and becomes visible once Spark's commit marker (``_SUCCESS``) is there, so a
rerun replaces what readers see while earlier versions stay untouched, and a
failed write is never read.

Streaming jobs commit one folder per micro-batch (or per statement).  A batch
that is already committed is skipped, which makes a replay after a restart
harmless.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def file_versions(spark: SparkSession, files: list[str]) -> list[str]:
    """Path, size and modification time of each of ``files``, from one listing per folder.

    ``files`` are URL-encoded paths, as ``DataFrame.inputFiles`` gives them.
    """
    wanted: dict[str, set[str]] = {}
    for path in files:
        folder, _, name = unquote(path).rpartition("/")
        wanted.setdefault(folder, set()).add(name)
    out = []
    for folder, names in wanted.items():
        fs, jpath = _fs(spark, folder)
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name in names:
                out.append(f"{folder}/{name} {status.getLen()} {status.getModificationTime()}")
    return sorted(out)


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(name)
    return sorted(names)


def _committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_MARKER}")


def _fresh_name(prefix: str) -> str:
    return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its folder."""
    target = f"{root.rstrip('/')}/{_fresh_name('v=')}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version(spark: SparkSession, root: str) -> str | None:
    for name in reversed(_children(spark, root, "v=")):
        folder = f"{root.rstrip('/')}/{name}"
        if _committed(spark, folder):
            return folder
    return None


def read_latest(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the newest committed version of the table at ``root``."""
    folder = latest_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(folder)


def store(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version and return the table read back with the same schema."""
    spark = df.sparkSession
    folder = write_version(df, root)
    return spark.read.schema(df.schema).parquet(folder)


def writer_number(spark: SparkSession, root: str, writer: str) -> int:
    """Number, from 0, of ``writer`` among those that have written to the table at ``root``; a new one gets the next."""
    known = _children(spark, root, "writer=")
    for i, name in enumerate(known):
        if name.endswith(f"-{writer}"):
            return i
    fs, jpath = _fs(spark, f"{root.rstrip('/')}/writer={len(known):06d}-{writer}")
    fs.mkdirs(jpath)
    return len(known)


def commit_batch(df: DataFrame, root: str, batch_key: int) -> bool:
    """Commit ``df`` as batch ``batch_key`` of the append-only table at ``root``.

    Returns False without writing when the batch is already committed.
    """
    spark = df.sparkSession
    batch_root = f"{root.rstrip('/')}/batch={batch_key:020d}"
    for name in _children(spark, batch_root, "a="):
        if _committed(spark, f"{batch_root}/{name}"):
            return False
    df.write.mode("errorifexists").parquet(f"{batch_root}/{_fresh_name('a=')}")
    return True


def committed_batches(
    spark: SparkSession, root: str, after: int | None = None, below: int | None = None
) -> list[tuple[int, str]]:
    """(batch key, folder) of every committed batch, one attempt per batch, in key order.

    ``after`` and ``below`` bound the keys (exclusive).  Keys are taken from
    one listing of ``root``, and only folders inside the bounds are checked
    for a commit, so a reader that starts from a snapshot does not pay for
    every older batch.
    """
    out = []
    for batch in _children(spark, root, "batch="):
        key = int(batch.split("=", 1)[1])
        if (after is not None and key <= after) or (below is not None and key >= below):
            continue
        batch_root = f"{root.rstrip('/')}/{batch}"
        for name in _children(spark, batch_root, "a="):
            folder = f"{batch_root}/{name}"
            if _committed(spark, folder):
                out.append((key, folder))
                break
    return out


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, below: int | None = None
) -> DataFrame:
    """Union of the committed batches (optionally only keys below ``below``)."""
    folders = [f for _, f in committed_batches(spark, root, below=below)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
