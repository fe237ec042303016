"""Jobs of (spark, data_dir) that run the text operators on the stored tables.

A data folder holds ``documents.parquet`` (doc_id, text, lang, source), and
where a job says so ``labels.parquet`` (doc_id, quality, toxic) and
``benchmark.parquet`` (item_id, text).  Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import (
    conversation_repair, decontamination, language_model, line_dedup, manifest, near_duplicates, packing, personal_data, quality,
    repeated_passages, sharding, token_counts, toxicity,
)
from retentio.llm.common import read_table, same
from retentio.session import job_dir

TOKENIZER = "byte_bpe_50k.json"
CONTEXT = 512


def _fold(n: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them at least ten documents share, and a digest of the rest."""
    done = line_dedup.drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"), min_docs=10)
    return done.select("doc_id", "line_stats.n_lines", "line_stats.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def counted_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``.

    The counts are kept in a cache per data folder, below the session's shared folder.
    """
    cache = job_dir(spark, "token_counts", hashlib.sha256(data_dir.encode()).hexdigest()[:16])
    return token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), cache)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 512 tokens."""
    return counted_tokens(spark, read_table(spark, data_dir, "documents"), data_dir).withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near copies that it belongs to, named by the smallest id."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the number of strict finds of each kind, a digest of them, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.split("strict_spans", ",")
    count = lambda kind: F.size(F.filter(kinds, lambda x: F.startswith(x, F.lit(kind + ":")))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in personal_data.KINDS], F.sha2("strict_spans", 256).alias("base_sha256"), "spans")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: text measures, whether the base rules reject it, and the final verdict."""
    judged = quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"), read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"measures.{c}") for c in counts], quality.base_failed(F.col("measures")).alias("base_failed"), "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: toxicity learned from two thirds of the labels, and the sentences behind it."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _fold(3) == 1
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probability under a unigram and a maximum-entropy model trained on six sevenths of the documents."""
    docs, held_out = read_table(spark, data_dir, "documents").select("doc_id", "text"), _fold(7) == 2
    trained = F.coalesce(~held_out, F.lit(True))
    model = language_model.fit(docs.where(trained))
    return language_model.score_texts(docs, model, trained=trained).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def token_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, length, padded_length, batch) for every row of ``docs``, by its number of tokens."""
    return packing.pack(counted_tokens(spark, docs, data_dir).select("doc_id", F.col("n_tokens").alias("length")), "length")


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its length in tokens, the padded length and the batch."""
    return token_batches(spark, read_table(spark, data_dir, "documents"), data_dir)


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs that an earlier document has too, and a digest of the rest."""
    return repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it contains a benchmark item, which one, and how much of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id").join(leaks, "doc_id", "left").select(
        "doc_id", F.col("item_id").isNotNull().alias("contaminated"), "item_id", F.coalesce("coverage", F.lit(0.0)).alias("coverage"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its shard of 16, cut to equal row counts along a curve through source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    placed = sharding.shard(docs, ["source", "lang", "size"], order=["text_crc32", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def received_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document: its digest and proof in the manifest of ``docs``, and whether the text in ``received_text`` is the one on record.

    The manifest's log is stored below the session's shared folder.
    """
    record = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.row_digest(*record, "text").alias("leaf"), manifest.row_digest(*record, "received_text").alias("received"))
    proved = manifest.prove(manifest.write_log(leaves, job_dir(spark, "manifest")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("proof")), 256).alias("proof_sha256"),
        manifest.folded_root(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per row of ``conversations`` (conv_id): the faults among its ``turns``, the cheapest repair and a digest of the outcome.

    A conversation without turns has no faults and nothing left.
    """
    found = conversation_repair.repair(turns)
    digests = conversation_repair.conversation_digests(found.turns)
    out = conversations.select("conv_id")
    for part in (found.report, digests):
        part = part.withColumnRenamed("conv_id", "_conv")
        out = out.join(part, same(F.col("conv_id"), F.col("_conv")), "left").drop("_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select("conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
