"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: each sentence gets a probability from its words,
and a document is toxic if at least one of its sentences is (noisy-or).  The
word weights are fitted so that the documents' probabilities match the labels;
nobody has to label sentences.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import PLAIN_WORDS, text_of
from retentio.session import materialize

_SENTENCE = re.compile(rb"[.!?\n]+")


def _sentences(text: str | None) -> list[list[bytes]]:
    return [x.translate(PLAIN_WORDS).split() for x in _SENTENCE.split((text or "").encode("utf-8", "replace"))]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, and toxic documents, that have each word: sums per batch."""
    for batch in batches:
        every, toxic = Counter(), Counter()
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = {w for s in _sentences(text) for w in s}
            every.update(words)
            if label:
                toxic.update(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(every), pa.binary()), pa.array(list(every.values()), pa.int64()), pa.array([toxic[w] for w in every], pa.int64())],
            ["word", "n", "n_toxic"],
        )


def _bags(known: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[[known[w] for w in s if w in known] for s in _sentences(x)] for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([[s for s in b if s] for b in bags], pa.list_(pa.list_(pa.int32())))], ["label", "bag"])
    return run


class NoisyOr:
    """Word weights, a sentence bias and the probability that a document is toxic without a known word."""

    def __init__(self, words: list[bytes], start: np.ndarray, leak: float):
        self.words, self.weights, self.bias, self.leak = words, start.astype(float), -4.0, leak

    def fit(self, bags: list[list[list[int]]], labels: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 2e-3) -> "NoisyOr":
        """Gradient ascent (Adam) on the documents' log-likelihood; toxic documents weigh as much as all others together."""
        doc = np.array([i for i, b in enumerate(bags) for _ in b], np.int64)
        sentence = np.array([k for k, s in enumerate(s for b in bags for s in b) for _ in s], np.int64)
        word = np.array([w for b in bags for s in b for w in s], np.int64)
        if not len(word):
            return self
        share = labels.mean()
        importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
        value = np.append(self.weights, self.bias)
        mean, square = np.zeros_like(value), np.zeros_like(value)
        for step in range(1, steps + 1):
            z = value[-1] + np.bincount(sentence, value[word], len(doc))
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            clean = np.log1p(-self.leak) - np.bincount(doc, np.logaddexp(0, np.clip(z, -30, 30)), len(bags))
            toxic = -np.expm1(clean)
            pull = np.where(labels == 1, np.exp(clean) / np.maximum(toxic, 1e-9), -1.0) * importance
            by_sentence = pull[doc] * p
            slope = np.append(np.bincount(word, by_sentence[sentence], len(self.weights)) - decay * value[:-1] / len(value), by_sentence.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        self.weights, self.bias = value[:-1], float(value[-1])
        return self


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_words: int = 5_000, doc_id: str = "doc_id", text: str = "text") -> NoisyOr:
    """Fit on the labelled rows of ``docs``; ``labels`` has the document id and ``toxic`` (0 or 1).

    At most about ``max_labelled`` labelled documents are used, picked by a
    hash of their id, and the ``max_words`` words that most set toxic documents
    apart.  Without toxic and clean examples every document scores 0.
    """
    marked = labels.where("toxic is not null").groupBy(F.col(doc_id).alias("_own")).agg(F.max("toxic").alias("label")).where("_own is not null")
    n = marked.count()
    if n > max_labelled:
        marked = marked.where(F.pmod(F.xxhash64("_own"), F.lit(1_000_000)) < F.lit(1_000_000 * max_labelled // n))
    examples = materialize(
        docs.select(F.col(doc_id).alias("_id"), text_of(text).alias("text")).join(F.broadcast(marked), F.col("_id") == F.col("_own"))
        .select("text", "label"))
    total, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic or toxic == total:
        return NoisyOr([], np.empty(0), 0.0)
    # How far a word's share of toxic documents lies above the overall share, in standard deviations.
    share = toxic / total
    counts = examples.mapInArrow(_word_counts, "word binary, n bigint, n_toxic bigint").groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    excess = (F.col("n_toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.where("n_toxic >= 2").withColumn("excess", excess).where("excess > 2").orderBy(F.desc("excess"), "word").limit(max_words).collect()
    words = [bytes(r.word) for r in best]
    start = np.array([np.log((r.n_toxic + 0.5) / (r.n - r.n_toxic + 0.5) / share * (1 - share)) for r in best])
    bags = examples.mapInArrow(_bags({w: i for i, w in enumerate(words)}), "label int, bag array<array<int>>").collect()
    return NoisyOr(words, start, 0.01).fit([b.bag for b in bags], np.array([b.label for b in bags], float))


def _score(model: NoisyOr, offending: float, id_name: str):
    weights = dict(zip(model.words, model.weights.tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, places = [], []
            for text in batch.column(1).to_pylist():
                clean, found = 1 - model.leak, []
                # Most texts have no known word, which one look at the set of their words tells.
                if not weights.keys().isdisjoint(text.encode("utf-8", "replace").translate(PLAIN_WORDS).split()):
                    for i, sentence in enumerate(_sentences(text)):
                        known = [weights[w] for w in sentence if w in weights]
                        if known:
                            p = 1 / (1 + np.exp(-np.clip(model.bias + sum(known), -30, 30)))
                            clean *= 1 - p
                            if p >= offending:
                                found.append(i)
                scores.append(float(1 - clean)), places.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(places, pa.list_(pa.int32()))], [id_name, "score", "sentences"])
    return run


def score_toxicity(docs: DataFrame, model: NoisyOr, offending: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, score, sentences) for every row of ``docs``.

    ``sentences`` numbers, from 0, the sentences whose own probability is at
    least ``offending``; sentences end at full stops, question and exclamation
    marks and line feeds.  NULL and empty texts get the score of a text without
    any known word.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), text_of(text).alias("_text")).mapInArrow(
        _score(model, offending, doc_id), f"`{doc_id}` {id_type}, score double, sentences array<int>")
