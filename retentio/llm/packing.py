"""Training batches with little padding: length buckets with optimal boundaries.

Texts of one batch are padded to the upper boundary of their bucket.  The
boundaries that waste the fewest tokens follow from the histogram of all
lengths by dynamic programming.  Inside a bucket the texts form batches of a
fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.operators.ranking import POS, add_positions


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending.  Layer by layer, the best start of
    the last bucket never moves left as the end moves right, so each layer is
    solved by halving: n log n instead of n squared.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate(([0.0], np.cumsum(counts, dtype=np.float64)))
    # Padded tokens up to here with one bucket; the unpadded total is the same for every choice.
    best = lengths * rows[1:]
    starts = []
    for _ in range(1, buckets):
        before = np.concatenate(([0.0], best))
        now, start = np.empty(n), np.zeros(n, np.int64)
        todo = [(0, n - 1, 0, n - 1)]
        while todo:
            lo, hi, first, last = todo.pop()
            if lo > hi:
                continue
            mid = (lo + hi) // 2
            at = np.arange(first, min(mid, last) + 1)
            cost = before[at] + lengths[mid] * (rows[mid + 1] - rows[at])
            k = int(np.argmin(cost))
            now[mid], start[mid] = cost[k], at[k]
            todo += [(lo, mid - 1, first, int(at[k])), (mid + 1, hi, int(at[k]), last)]
        best = now
        starts.append(start)
    out, end = [], n - 1
    for start in reversed(starts):
        out.append(int(lengths[end]))
        end = int(start[end]) - 1
        if end < 0:
            return out[::-1]
    return [int(lengths[end]), *out][::-1] if not out else sorted([int(lengths[end]), *out])


def pack(
    docs: DataFrame, length: str, buckets: int = 16, batch_tokens: int = 65_536, multiple: int = 64, doc_id: str = "doc_id",
) -> DataFrame:
    """(``doc_id``, ``length``, padded_length, batch) for every row of ``docs``.

    Padded lengths are multiples of ``multiple``.  ``batch`` numbers the
    batches from 0; all rows of a batch have one padded length, and together
    they hold at most ``batch_tokens`` tokens with padding.  A text longer than
    that has a batch of its own.  Rows of one bucket are dealt to batches in an
    order given by a hash of the id.  NULL and zero lengths take the smallest
    padded length.
    """
    size = F.greatest(F.ceil(F.coalesce(F.col(length), F.lit(0)) / multiple), F.lit(1)).cast("long") * multiple
    sized = docs.select(F.col(doc_id).alias("id"), F.col(length).alias("length"), size.alias("size"))
    # One row per multiple up to the longest text: it grows with the longest text, not with the table.
    found = sorted((int(x), int(n)) for x, n in sized.groupBy("size").count().collect())
    if not found:
        return sized.select(F.col("id").alias(doc_id), F.col("length").alias(length), F.col("size").alias("padded_length"), F.lit(0).cast("long").alias("batch"))
    lengths, counts = (np.array(v, dtype=np.int64) for v in zip(*found, strict=True))
    ends = best_boundaries(lengths, counts, buckets)
    bucket = F.lit(len(ends) - 1)
    for i in range(len(ends) - 2, -1, -1):
        bucket = F.when(F.col("size") <= ends[i], F.lit(i)).otherwise(bucket)
    placed = add_positions(sized.withColumn("bucket", bucket), ["bucket", F.xxhash64("id"), "id", "length"])
    which = np.searchsorted(ends, lengths)
    rows = [int(counts[which == i].sum()) for i in range(len(ends))]
    each = [max(1, batch_tokens // end) for end in ends]
    first_row = [sum(rows[:i]) for i in range(len(ends))]
    first_batch = [sum(-(-rows[j] // each[j]) for j in range(i)) for i in range(len(ends))]
    pick = lambda values: F.get(F.array(*[F.lit(v).cast("long") for v in values]), F.col("bucket"))
    return placed.select(
        F.col("id").alias(doc_id), F.col("length").alias(length), pick(ends).alias("padded_length"),
        (pick(first_batch) + F.floor((F.col(POS) - pick(first_row)) / pick(each))).cast("long").alias("batch"),
    )
