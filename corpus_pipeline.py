"""From raw documents to training batches: filter, de-duplicate, decontaminate and pack.

``run(spark, data_dir)`` applies the stages in order.  Each takes the table its
predecessor kept and returns the same columns; the last one returns the
batches.  Results are written below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import decontamination, jobs, line_dedup, near_duplicates, quality
from retentio.llm.common import read_table
from retentio.session import job_dir
from retentio.sources.store import store


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    columns = docs.columns
    return quality.judge(docs, read_table(spark, data_dir, "labels"), name="_measures", verdict="_kept").where("_kept").select(*columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least ten of them share; n_chars, if there, is the new length."""
    short = line_dedup.drop_common_lines(docs, min_docs=10, stats="_lines").drop("_lines")
    if "n_chars" in docs.columns:
        short = short.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return short.select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def training_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's padded length and batch, by its number of tokens."""
    return jobs.token_batches(spark, docs, data_dir)


STAGES = [
    ("quality", good_quality),
    ("common_lines", without_common_lines),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("packing", training_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; every result is stored and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), job_dir(spark, "corpus_pipeline", name))
    return docs
