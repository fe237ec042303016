"""Finding documents that contain benchmark items, whole or rearranged.

Greedy string tiling covers a benchmark item with passages of a document: it
marks the longest common passage first, then the next longest that does not
touch a marked word, and so on.  The order of the passages does not matter, so
an item whose sentences were moved is still found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.bag_minhash import shingles
from retentio.llm.common import plain_words, text_of

#: Benchmark words sent to the tasks at a time; a larger benchmark is compared in several passes.
BLOCK_WORDS = 2_000_000
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])")


def units(text: str | None) -> list[bytes]:
    """Plain words of ``text``; in scripts without spaces each character is one."""
    if text and not text.isascii():
        text = _UNSPACED.sub(r" \1 ", text)
    return plain_words(text)


def tiled(item: list[bytes], text: list[bytes], seeds: list[tuple[int, int]], shortest: int) -> int:
    """Words of ``item`` covered by greedy tiles of at least ``shortest`` words shared with ``text``.

    ``seeds`` are the places (in item, in text) whose runs of ``shortest``
    words have equal hashes; longer passages grow from them word by word.
    """
    free_item, free_text = [True] * len(item), [True] * len(text)
    covered = 0
    while True:
        longest, tiles = shortest, []
        for i, j in seeds:
            if i and j and free_item[i - 1] and free_text[j - 1] and item[i - 1] == text[j - 1]:
                continue  # part of a longer passage that an earlier seed starts
            n = 0
            while i + n < len(item) and j + n < len(text) and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                n += 1
            if n > longest:
                longest, tiles = n, [(i, j)]
            elif n == longest:
                tiles.append((i, j))
        if not tiles:
            return covered
        for i, j in tiles:
            if all(free_item[i : i + longest]) and all(free_text[j : j + longest]):
                free_item[i : i + longest] = free_text[j : j + longest] = [False] * longest
                covered += longest


def _search(items: list[tuple[int, list[bytes]]], shortest: int, coverage: float):
    """Compare every text with the benchmark items of one block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, short = defaultdict(list), defaultdict(lambda: defaultdict(list))
        for k, (_, words) in enumerate(items):
            if len(words) < shortest:
                short[len(words)][int(shingles(words, len(words))[0])].append(k)
                continue
            for i, h in enumerate(shingles(words, shortest).tolist()):
                where[h].append((k, i))
        wanted = np.sort(np.fromiter(where, np.uint64, len(where)))
        whole = {n: np.fromiter(found, np.uint64, len(found)) for n, found in short.items()}
        for batch in batches:
            out = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = units(text)
                for n, hashes in whole.items():
                    if len(words) >= n:
                        for h in np.intersect1d(shingles(words, n), hashes).tolist():
                            out += [(row, items[k][0], 1.0) for k in short[n][h]]
                if len(words) < shortest or not len(wanted):
                    continue
                runs = shingles(words, shortest)
                at = np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)
                seeds = defaultdict(list)
                for j in np.flatnonzero(wanted[at] == runs).tolist():
                    for k, i in where[int(runs[j])]:
                        seeds[k].append((i, j))
                for k, found in seeds.items():
                    name, item = items[k]
                    if shortest * len({i for i, _ in found}) < coverage * len(item):
                        continue  # even without overlaps these seeds could not cover enough
                    share = tiled(item, words, found, shortest) / len(item)
                    if share >= coverage:
                        out.append((row, name, share))
            rows = pa.array([x[0] for x in out], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array([x[1] for x in out], pa.int64()), pa.array([x[2] for x in out], pa.float64())],
                ["id", "item_id", "coverage"],
            )
    return run


def contaminated(
    docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, shortest: int = 5, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``doc_id``, item_id, coverage) for each document that holds a benchmark item: the item it covers most.

    ``benchmark`` has item_id and text.  Words are compared without case and
    ASCII punctuation, and scripts without spaces by character.  An item counts
    as contained if tiles of at least ``shortest`` words cover the share
    ``coverage`` of it; an item with fewer words must occur as a whole, and one
    without words never counts.  The benchmark goes to the tasks in blocks of bounded
    size, each compared with all documents.  Documents without an id or text
    give no row; of equal coverage the smaller item_id is named.
    """
    spark = docs.sparkSession
    id_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {id_type}, item_id bigint, coverage double"
    rows = docs.select(F.col(doc_id).alias("id"), text_of(text).alias("text")).where(F.col("id").isNotNull())
    found, block, size = [], [], 0

    def compare() -> None:
        found.append(rows.mapInArrow(_search(list(block), shortest, coverage), schema))

    for item in benchmark.select(F.col("item_id").cast("long"), text_of("text")).where("item_id is not null").toLocalIterator():
        words = units(item[1])
        if not words:
            continue
        if block and size + len(words) > BLOCK_WORDS:
            compare()
            block, size = [], 0
        block.append((item[0], words))
        size += len(words)
    if block:
        compare()
    hits = spark.createDataFrame([], schema)
    for part in found:
        hits = hits.union(part)
    best = F.max(F.struct("coverage", (-F.col("item_id")).alias("item")))
    return hits.groupBy("id").agg(best.alias("best")).select(
        F.col("id").alias(doc_id), (-F.col("best.item")).alias("item_id"), F.col("best.coverage").alias("coverage"))
