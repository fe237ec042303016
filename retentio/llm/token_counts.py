"""Token counts of whole texts, kept in a cache that later runs reuse.

A text is known by the digest of its content and a tokenizer by the digest of
its file.  Texts whose digest is in the cache are not encoded again, and each
distinct missing text is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import same, text_of
from retentio.session import materialize
from retentio.sources.store import exists

CACHE = "tokenizer string, digest binary, n_tokens bigint"
#: Words whose counts a process remembers before it starts afresh, which bounds its memory.
REMEMBERED = 1_000_000

def _splits_at_blanks(spec: dict) -> bool:
    """True if the tokenizer never joins what stands before a single blank with what follows it.

    That holds for byte-level pre-tokenizers with their standard pattern: a
    single blank between two other characters always begins a new piece.
    """
    pre = spec.get("pre_tokenizer") or {}
    return (
        pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        and spec.get("normalizer") is None
        and not any(re.search(r"\s", t["content"]) or t.get("lstrip") or t.get("rstrip") or t.get("normalized") for t in spec.get("added_tokens", []))
    )


@lru_cache(maxsize=1)
def counter(model: bytes, name: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each text of a list, without added begin or end tokens.

    ``name`` tells the library: tokenizers for .json, sentencepiece for .model.
    The function lives on in its process, so that later tasks there know the words of earlier ones.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)] if texts else []

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(x.ids) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _splits_at_blanks(json.loads(model)):
        return encode
    first: dict[str, int] = {}
    later: dict[str, int] = {}

    def learn(known: dict[str, int], words: set[str], blank: str) -> None:
        # A word that touches other white space is no piece of its own and stays unknown.
        new = [w for w in words.difference(known) if w and not w[0].isspace() and not w[-1].isspace()]
        known.update(zip(new, encode([blank + w for w in new]), strict=True))

    def count(texts: list[str]) -> list[int]:
        """Words repeat, so each distinct one goes to the tokenizer once, together with the blank before it."""
        if len(first) + len(later) > REMEMBERED:
            first.clear(), later.clear()
        cut = [x.split(" ") for x in texts]
        heads = [words.pop(0) for words in cut]
        learn(first, set(heads), "")
        learn(later, set().union(*cut), " ")
        out, others = [], []
        for i, (head, words) in enumerate(zip(heads, cut, strict=True)):
            try:
                out.append(first[head] + sum(map(later.__getitem__, words)))
            except KeyError:
                out.append(0)
                others.append(i)
        for i, n in zip(others, encode([texts[i] for i in others]), strict=True):
            out[i] = n
        return out

    return count


def _count(model: bytes, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        count = counter(model, name)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(count(part.column(1).to_pylist()), pa.int64())], ["digest", "n_tokens"])
    return run


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache: str, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``doc_id``, n_bytes, n_tokens) for every row of ``docs``.

    ``tokenizer_file`` is read here and sent to the tasks.  ``cache`` is the
    folder of the cache table, which this appends to; it may be shared by many
    inputs and tokenizers.  NULL text counts as empty: no bytes, no tokens.
    Repeated rows come back as often as they occur.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    content = text_of(text)
    digest = F.unhex(F.sha2(content, 256))
    keyed = materialize(docs.select(F.col(doc_id).alias("id"), digest.alias("digest"), F.octet_length(content).cast("long").alias("n_bytes")))

    def cached() -> DataFrame:
        """One row per text, stored, so that a join with it can split a text with very many copies."""
        if not exists(spark, cache):
            return spark.createDataFrame([], "digest binary, n_tokens bigint")
        rows = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return rows.join(distinct.select("digest"), "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # Each task reduces the copies of a text to one row before they meet anything else.
    distinct = keyed.groupBy("digest").agg(F.min("id").alias("first"))
    missing = materialize(distinct.join(cached(), "digest", "left_anti"))
    if not missing.isEmpty():
        rows = docs.select(F.col(doc_id).alias("id"), digest.alias("own"), content.alias("text"))
        texts = rows.join(missing, (F.col("own") == F.col("digest")) & same(F.col("id"), F.col("first")), "left_semi")
        counted = texts.select("own", "text").mapInArrow(_count(model, tokenizer_file), "digest binary, n_tokens bigint")
        counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    return keyed.join(materialize(cached()), "digest").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
