"""Shards whose files can be skipped by any of several metadata columns.

Every metadata column is cut into cells that hold about equally many rows.  A
Hilbert curve visits the grid of cells so that neighbours on the curve are
neighbours in every column.  The documents are sorted along the curve and cut
into runs of equal length: each run covers a small range of every column, so
Parquet's minima and maxima rule most files out whichever column is filtered.

Built from SQL functions only.  The cells' edges are the only rows that reach
the driver (at most 2 ** bits per column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.operators.ranking import POS, TOTAL, add_positions, tile_of_position


def curve_steps(n: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve through ``n`` dimensions as a table of steps.

    A state is the corner where the curve enters a cube (``e``) and the axis along
    which it leaves it (``d``), numbered ``e * n + d``.  For each state and each of
    the 2 ** n halves-of-every-axis that a point can lie in, entry
    ``state * 2 ** n + half`` holds the half's place on the curve and the state inside it.
    """
    size = 1 << n

    def turn(x: int, by: int) -> int:
        by %= n
        return ((x << by) | (x >> (n - by))) & (size - 1)

    gray = [i ^ (i >> 1) for i in range(size)]
    places, states = [], []
    for e in range(size):
        for d in range(n):
            for half in range(size):
                w = gray.index(turn(half ^ e, -(d + 1)))
                enter = gray[(w - 1) // 2 * 2] if w else 0
                odd = w if w % 2 else w - 1
                axis = (odd ^ (odd + 1)).bit_length() - 1 if w else 0
                places.append(w)
                states.append((e ^ turn(enter, d + 1)) * n + (d + axis + 1) % n)
    return places, states


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the point with these integer coordinates, each below 2 ** ``bits``."""
    n = len(cells)
    places, states = (F.array(*[F.lit(x) for x in t]) for t in curve_steps(n))

    def step(at: Column, level: Column) -> Column:
        half = sum((F.call_function("shiftright", c, level).bitwiseAND(1) * (1 << i) for i, c in enumerate(cells)), F.lit(0))
        k = (at["state"] * (1 << n) + half).cast("int")
        return F.struct((at["index"] * (1 << n) + F.get(places, k)).alias("index"), F.get(states, k).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*[F.lit(i) for i in reversed(range(bits))]), start, step)["index"]


def _sortable(docs: DataFrame, column: str) -> Column:
    """A value's sort key: numbers and times as ``number``, everything else as ``text``."""
    kind, value = docs.schema[column].dataType, F.col(column)
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        value = F.unix_micros(value.cast("timestamp"))
    number = isinstance(kind, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))
    return F.struct(
        (value if number else F.lit(None)).cast("double").alias("number"),
        (F.lit(None) if number else value).cast("string").alias("text"),
    )


def cell_edges(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[list[tuple]]:
    """Per dimension the lowest value of each of its cells, in order; at most 2 ** ``bits`` each.

    Cells hold about equally many rows; a value is never split, so a frequent one has a cell of its own.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("dim"), _sortable(docs, c).alias("key")) for i, c in enumerate(dimensions)])
    counted = docs.select(F.explode(keys).alias("k")).groupBy("k.dim", "k.key").agg(F.count(F.lit(1)).alias("n"))
    ranked = add_positions(counted, ["dim", "key"], weight="n")
    # Every row counts once in every dimension, so each dimension holds the same share of all positions.
    rows = F.col(TOTAL) / len(dimensions)
    cell = F.floor((F.col(POS) - F.col("dim") * rows) * (1 << bits) / rows)
    lowest = ranked.groupBy("dim", cell.alias("cell")).agg(F.min("key").alias("key")).collect()
    return [sorted(((r.cell, tuple(r.key)) for r in lowest if r.dim == i)) for i in range(len(dimensions))]


def _cell(value: Column, edges: list[tuple]) -> Column:
    """Number of the cell that holds ``value``; NULL lies before all other values."""
    keys = [F.struct(F.lit(n).cast("double").alias("number"), F.lit(t).cast("string").alias("text")) for _, (n, t) in edges[1:]]
    return sum((F.when(value >= k, 1).otherwise(0) for k in keys), F.lit(0))


def shard(
    docs: DataFrame, dimensions: Sequence[str], shards: int = 16, bits: int = 5, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, from 0).

    The numbers of rows in two shards differ by one at most.  Rows in one grid
    cell are sorted by the columns ``order``, which should tell all rows apart.
    Columns named ``shard`` or ``slot`` are replaced.

    NULL is a value like any other and sorts first; repeated rows each get a
    slot.  With fewer rows than shards the last shards stay empty, and an empty
    table gives an empty one.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    edges = cell_edges(docs, dimensions, bits)
    cells = [_cell(_sortable(docs, c), e) for c, e in zip(dimensions, edges)]
    rows = docs.select(
        F.struct(*kept).alias("row"), F.struct(*[c.cast("int").alias(f"c{i}") for i, c in enumerate(cells)]).alias("cells"),
        F.struct(*order).alias("order"),
    ).withColumn("curve", curve_index([F.col("cells")[f"c{i}"] for i in range(len(cells))], bits))
    ranked = add_positions(rows.drop("cells"), ["curve", "order"])
    number = tile_of_position(F.col(POS), F.col(TOTAL), shards) - 1
    first = number * F.floor(F.col(TOTAL) / shards) + F.least(number, F.col(TOTAL) % shards)
    return ranked.select(*[F.col("row")[c].alias(c) for c in kept], number.alias("shard"), (F.col(POS) - first).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write a table with ``shard`` and ``slot`` as one folder per shard, its files in slot order."""
    (sharded.repartitionByRange(F.col("shard"), F.col("slot")).sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(folder))
