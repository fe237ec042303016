"""Exact ranks, tiles and quantiles without a single-partition window.

``Window.orderBy`` with no partition key runs in one task, and exact
percentile aggregates gather every distinct value in one task.  Both fail at
scale.  Here the rows are range-partitioned on a total order and sorted
inside each partition; the result is checkpointed, so partition ids and row
positions stay fixed however often it is read.  Each partition's size gives
its offset (one row per partition, so the offset table is bounded by the
partition count and safe to broadcast), and a row's global position is its
partition offset plus its place inside the partition.

Ties are broken by a key in the sort order, which also spreads a heavily
repeated value over many partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import ROUND_FLOOR, Decimal
from fractions import Fraction
from functools import reduce
from operator import and_, or_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.session import ensure_checkpoint_dir, materialize, shuffle_partitions

POS, TOTAL = "_pos", "_total"


def _as_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def add_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos``: the rows (or total ``weight``) strictly before each row, and ``_total``.

    ``order`` must be a total order (include a unique key) for positions to be
    reproducible.  Ascending columns put NULLs first, descending ones last.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _as_columns(order)
    n_parts = partitions or shuffle_partitions(spark)
    ranked = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    ranked = ranked.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    if weight is None:
        # Within a partition the generated id counts rows from pid * 2^33 upwards.
        ranked = ranked.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    else:
        before = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
        ranked = ranked.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)).cast("long"))
        sizes = ranked.groupBy("_pid").agg(F.sum(weight).cast("long").alias("_size"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias(TOTAL),
    )
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(POS, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_mid", "_local", "_offset")
    )


def tile_of_position(pos: Column, total: Column, k: int) -> Column:
    """NTILE number (1-based) of zero-based position ``pos`` among ``total`` rows.

    The first ``total mod k`` tiles hold one row more than the others.
    """
    q = F.floor(total / k).cast("long")
    r = (total % k).cast("long")
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        r + F.floor((pos - big) / q) + 1
    ).cast("int")


def common_type(df: DataFrame, columns: Sequence[str]) -> T.DataType:
    """A type that holds the values of all ``columns`` exactly: double if one is floating, else a wide decimal."""
    types = [df.schema[c].dataType for c in columns]
    if any(isinstance(t, (T.FloatType, T.DoubleType)) for t in types):
        return T.DoubleType()
    return T.DecimalType(38, max([t.scale for t in types if isinstance(t, T.DecimalType)], default=0))


def ntile(df: DataFrame, order: Sequence[str | Column], k: int, name: str) -> DataFrame:
    """Add column ``name``: equal-count tile 1..k of each row in ``order`` (ties already broken)."""
    ranked = add_positions(df, order)
    return ranked.withColumn(name, tile_of_position(F.col(POS), F.col(TOTAL), k)).drop(POS, TOTAL)


def ntiles(df: DataFrame, key: str, tiles: dict[str, tuple[str, bool]], k: int) -> DataFrame:
    """Several NTILEs of one table in a single ranking pass.

    ``tiles`` maps each output name to (column, descending).  Ascending tiles
    put NULLs first and descending ones last; ties are broken by ``key``
    ascending, which must be unique.  Returns ``key``, each ranked column
    (with its own type) and one column per tile.

    The columns are stacked into (tile, sort value, key) rows of a common
    type that holds them exactly, so one range sort and one checkpoint serve every tile.
    Every row of ``df`` gives one stacked row per tile, so with n rows the
    tile sorted i-th (by name) holds positions i*n .. (i+1)*n - 1 and no
    count per tile is needed.  The values ride along with the positions and
    are gathered back to one row per key with the tiles.
    """
    names = sorted(tiles)
    columns = {c for c, _ in tiles.values()}
    common = common_type(df, sorted(columns))
    parts = []
    for name in names:
        column, descending = tiles[name]
        v = F.col(column).cast(common)
        flag = v.isNull() if descending else v.isNotNull()
        parts.append(F.struct(
            F.lit(name).alias("_t"), flag.cast("int").alias("_null"), (-v if descending else v).alias("_v"),
            v.alias("_orig"),
        ))
    stacked = df.select(F.col(key), F.explode(F.array(*parts)).alias("_s")).select(
        key, "_s._t", "_s._null", "_s._v", "_s._orig"
    )
    ranked = add_positions(stacked, ["_t", "_null", "_v", key])
    n = (F.col(TOTAL) / len(names)).cast("long")
    index = F.lit(0)
    for i, name in enumerate(names):
        index = F.when(F.col("_t") == name, F.lit(i)).otherwise(index)
    tiled = ranked.select(key, "_t", "_orig", tile_of_position(F.col(POS) - index * n, n, k).alias("_tile"))
    types = {f.name: f.dataType for f in df.schema.fields}
    source = {}
    for name in names:
        source.setdefault(tiles[name][0], name)
    values = [
        F.max(F.when(F.col("_t") == source[c], F.col("_orig"))).cast(types[c]).alias(c) for c in sorted(columns)
    ]
    return tiled.groupBy(key).agg(
        *values, *[F.max(F.when(F.col("_t") == name, F.col("_tile"))).alias(name) for name in tiles]
    )


def _targets(n: int, probs: Sequence[float]) -> list[tuple[int, int, Fraction]]:
    """(low position, high position, fraction) of each probability at position (n-1)p."""
    out = []
    for p in probs:
        t = Fraction(n - 1) * Fraction(p).limit_denominator(10**9)
        lo = int(t)
        out.append((lo, min(lo + 1, n - 1), t - lo))
    return out


def quantile_points(
    df: DataFrame, value: str, probs: Sequence[float], group: str | None = None
) -> dict:
    """Order statistics around position (n-1)p of ``value``, per ``group``.

    Returns ``{group_value: (n, [(lo_value, hi_value, fraction), ...])}``; NULL
    values are ignored.  Only the few values around each position reach the
    driver; the counting runs over value counts, so repeated values cost one
    row each.
    """
    keys = [group] if group else []
    vc = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranked = add_positions(vc, keys + [value], weight="_w").cache()
    try:
        sizes = ranked.groupBy(*keys).agg(F.min(POS).alias("_start"), F.sum("_w").alias("_n")).collect()
        wanted: dict = {}
        needed: list[int] = []
        for row in sizes:
            g = row[group] if group else None
            n, start = int(row["_n"]), int(row["_start"])
            targets = _targets(n, probs)
            wanted[g] = (n, start, targets)
            for lo, hi, _ in targets:
                needed.extend([start + lo, start + hi])
        if not needed:
            return {}
        hit = F.lit(False)
        for p in sorted(set(needed)):
            hit = hit | ((F.col(POS) <= p) & (F.lit(p) < F.col(POS) + F.col("_w")))
        rows = ranked.where(hit).select(*keys, value, POS, "_w").collect()
    finally:
        ranked.unpersist()
    spans = [(int(r[POS]), int(r[POS]) + int(r["_w"]), r[value]) for r in rows]

    def at(p: int):
        for a, b, v in spans:
            if a <= p < b:
                return v
        raise RuntimeError(f"position {p} not found")

    out = {}
    for g, (n, start, targets) in wanted.items():
        out[g] = (n, [(at(start + lo), at(start + hi), frac) for lo, hi, frac in targets])
    return out


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Mapping[str, float]) -> DataFrame:
    """Per group (NULL keys included) one column per entry of ``probs``: the interpolated quantile at position (n-1)p.

    All rows are ranked together, so a group of any size is spread over the
    partitions; only the two rows around each position are gathered.
    """
    ranked = add_positions(df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias(value)), [*keys, value])
    sizes = materialize(ranked.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.min(POS).alias("_start"), F.count(F.lit(1)).alias("_n")))
    placed = ranked.join(sizes, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]))
    place = F.col(POS) - F.col("_start")
    at = {name: (F.col("_n") - 1) * F.lit(float(p)) for name, p in probs.items()}
    near = reduce(or_, [(place == F.floor(a)) | (place == F.ceil(a)) for a in at.values()])
    share = lambda a: F.when(place == F.floor(a), 1 - (a - F.floor(a))).otherwise(0) + F.when(place == F.ceil(a), a - F.floor(a)).otherwise(0)
    return placed.where(near).groupBy(*keys).agg(*[F.sum(F.col(value) * share(a)).alias(name) for name, a in at.items()])


def interpolate_exact(lo, hi, frac: Fraction):
    """Linear interpolation kept exact: Decimal for decimal and integer values."""
    if isinstance(lo, float) or isinstance(hi, float):
        return interpolate_float(lo, hi, frac)
    a, b = Decimal(lo), Decimal(hi)
    return a + (b - a) * (Decimal(frac.numerator) / Decimal(frac.denominator))


def interpolate_float(lo, hi, frac: Fraction) -> float:
    """NumPy's linear interpolation, term for term, so results match it bit for bit."""
    a, b, t = float(lo), float(hi), float(frac)
    diff = b - a
    if t >= 0.5:
        return b - diff * (1 - t)
    return a + diff * t


QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float] = QUARTILES) -> list:
    """Exact interpolated quantiles of one column (Decimal unless the column is floating)."""
    points = quantile_points(df, value, probs)
    if not points:
        return []
    _, triples = points[None]
    return [interpolate_exact(lo, hi, frac) for lo, hi, frac in triples]


def edges_by_column(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUARTILES) -> dict:
    """Exact quantile edges of several columns in one ranking pass.

    The columns are stacked into (column, value) rows of a common type, so one
    sort serves all of them.
    """
    common = common_type(df, columns)
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast(common).alias("_v")) for c in columns])
        ).alias("_s")
    ).select("_s._col", "_s._v")
    points = quantile_points(stacked, "_v", probs, group="_col")
    return {
        c: [interpolate_exact(lo, hi, frac) for lo, hi, frac in points[c][1]] if c in points else []
        for c in columns
    }


def edge_literal(edge, data_type: T.DataType) -> Column:
    """``edge`` as a literal that ``x > edge`` compares exactly for a column of ``data_type``.

    Between decimals of different scales Spark may round the finer one.  An
    edge rounded down to the column's own scale lies above the same values.
    """
    if not isinstance(edge, Decimal):
        return F.lit(edge)
    scale = data_type.scale if isinstance(data_type, T.DecimalType) else 0
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return F.lit(float(edge))
    return F.lit(edge.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_FLOOR))


def bucket_by_edges(x: Column, edges: Sequence, check_unique: bool = True, data_type: T.DataType | None = None) -> Column:
    """Bucket 1..len(edges)-1: 1 + the inner edges strictly below ``x`` (right-closed bins).

    Equal edges are an error unless ``check_unique`` is False.  ``data_type``
    is the type of ``x``; decimal and integer columns need it for exact edges.
    """
    if len(edges) < 2:
        raise ValueError("need at least two edges")
    if check_unique and len(set(edges)) != len(edges):
        raise ValueError(f"Bin edges must be unique: {list(map(str, edges))}")
    bucket = F.lit(1)
    for e in edges[1:-1]:
        bucket = bucket + F.when(x > (F.lit(e) if data_type is None else edge_literal(e, data_type)), 1).otherwise(0)
    return bucket.cast("int")
