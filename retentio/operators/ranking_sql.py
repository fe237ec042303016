"""Exact ranks as plain SQL text, for views that must follow their tables.

``ranking.add_positions`` stores the sorted rows, so its result shows the data of
the moment.  The text built here computes the same positions inside one query:
a few hundred rows, chosen by the hash of their keys, cut the sort order into
buckets; rows are numbered inside their bucket and moved up by the size of the
buckets before it.  The cuts only decide how evenly the work is spread, never
a result.  One value that fills the table is spread as well, because the key ends
in a column that tells rows apart.
"""

from __future__ import annotations

#: The last part of ``bucketed``, for rows that were stored with their ``key`` and ``bucket`` as ``placed``.
BUCKETS = """buckets AS (
  SELECT bucket AS number, sum(n) OVER (ORDER BY bucket) - n AS before, sum(n) OVER () AS total, lead(low) OVER (ORDER BY bucket) AS next_low
  FROM (SELECT bucket, count(*) AS n, min(key) AS low FROM placed GROUP BY bucket))"""


def bucketed(rows: str, key: str, side: int = 16) -> str:
    """``WITH`` parts on top of the named query ``rows``, to be followed by a ``SELECT``.

    ``key`` lists the sort columns (ascending, NULL first) and should tell rows
    apart.  There are up to ``side`` * ``side`` buckets, found in two steps of ``side``.

    ``placed`` has the rows with ``key`` and ``bucket``; ``buckets`` has one row per
    bucket: the rows ``before`` it, the ``total`` and the lowest key of the next one.
    """
    coarse = f"{side} * size(filter(cut.coarse, x -> x <= key))"
    return f"""
keyed AS (SELECT *, struct({key}) AS key FROM {rows}),
cuts AS (
  SELECT struct(fine, filter(fine, (x, i) -> i % {side} = {side - 1}) AS coarse) AS cut FROM (
    SELECT array_sort(collect_list(key)) AS fine FROM (SELECT key FROM keyed ORDER BY xxhash64(key), key LIMIT {side * side - 1}))),
placed AS (
  SELECT * EXCEPT (cut), {coarse} + size(filter(slice(cut.fine, {coarse} + 1, {side}), x -> x <= key)) AS bucket
  FROM (SELECT *, (SELECT cut FROM cuts) AS cut FROM keyed)),
{BUCKETS}"""


#: Selects from ``placed`` and ``buckets`` each row with ``pos``, its place from 0, and ``total``.  Every row has its bucket;
#: a left join keeps Spark from working the bucket out once more to drop rows without one.
POSITIONS = """SELECT /*+ BROADCAST(buckets) */ placed.*, total,
    before + row_number() OVER (PARTITION BY bucket ORDER BY key) - 1 AS pos
  FROM placed LEFT JOIN buckets ON bucket = number"""

#: Selects each row of ``placed`` with ``next``, the key of the row that follows it in the whole order.
SUCCESSORS = """SELECT /*+ BROADCAST(buckets) */ placed.*, coalesce(lead(key) OVER (PARTITION BY bucket ORDER BY key), next_low) AS next
  FROM placed LEFT JOIN buckets ON bucket = number"""


def tile(pos: str, total: str, k: int) -> str:
    """NTILE number, from 1, of place ``pos`` among ``total`` rows; the first tiles take the remainder."""
    q, r = f"({total} div {k})", f"({total} % {k})"
    return f"int(if({pos} < {r} * ({q} + 1), {pos} div ({q} + 1), {r} + ({pos} - {r} * ({q} + 1)) div greatest({q}, 1)) + 1)"
