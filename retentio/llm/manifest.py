"""Merkle manifest of a table: digests that prove each row belongs to a published root.

Rows are leaves, in order, of one tree per group (such as a source).  Runs of
``WIDTH`` consecutive nodes are hashed into their parent until one is left; the
groups' roots then form a tree of their own.

The nodes are kept in an append log, in the order in which they are complete:
a node follows its last descendant.  Builders work side by side on segments of
``SEGMENT`` leaves that are aligned with the tree, so each holds whole subtrees
and needs nothing from its neighbours.  Their roots are the leaves of the next
tier of segments, and so on.  As subtree sizes follow from the number of
leaves alone, so does every node's position in the log (``log_position``), and
a proof is read from a few segments without searching.

All of it runs as SQL functions.  A segment is the largest group of rows that
ever meets in one task, however many rows a source has.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import same
from retentio.operators.ranking import POS, TOTAL, add_positions
from retentio.session import materialize
from retentio.sources.store import store

WIDTH = 3
#: Levels of one segment, and the leaves that it holds.
HEIGHT = 5
SEGMENT = WIDTH**HEIGHT


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: str | Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    def part(value: str | Column) -> Column:
        value = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(*[part(f) for f in fields])


def log_position(level: int, last: str) -> str:
    """Position in a segment's log, from 0, of the node of ``level`` whose last leaf is ``last`` (SQL, as the result).

    Before it come all nodes whose leaves all lie before ``last`` (whole subtrees,
    so their number follows from ``last``) and its own lower levels.
    """
    return " + ".join([str(level), *[f"({last}) div {WIDTH**i}" for i in range(HEIGHT + 1)]])


def _last_leaf(level: int, node: str) -> str:
    return f"least(({node} + 1) * {WIDTH**level}, count) - 1"


def _segment_logs(segments: DataFrame) -> DataFrame:
    """Turn the array ``leaves`` into ``log``: the nodes up to ``height`` levels above them, in the order of completion."""
    levels = ["leaves"]
    for i in range(1, HEIGHT + 1):
        run = f"slice({levels[-1]}, run * {WIDTH} + 1, {WIDTH})"
        parents = f"transform(sequence(0, int(ceil(size({levels[-1]}) / {WIDTH})) - 1), run -> sha2(array_join({run}, ''), 256))"
        segments = segments.withColumn(f"level{i}", F.expr(f"if(height >= {i}, {parents}, NULL)"))
        levels.append(f"level{i}")
    completed = ", ".join(
        f"if({_last_leaf(i, f'at div {WIDTH**i}')} = at, get(level{i}, int(at div {WIDTH**i})), NULL)" for i in range(1, HEIGHT + 1))
    log = F.expr(f"flatten(transform(leaves, (leaf, at) -> array_compact(array(leaf, {completed}))))")
    return segments.withColumn("log", log).drop(*levels)


def _write_tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Store the log over ``nodes`` (tree, at, size, node, row) below ``folder``, one table per tier of segments.

    ``at`` is a leaf's place in its tree of ``size`` leaves; ``row`` is kept beside
    it.  In the last tier every tree has one segment, which ends in its root.
    """
    tiers = []
    while True:
        segments = nodes.groupBy("tree", "size", F.floor(F.col("at") / SEGMENT).alias("segment")).agg(
            F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("s"))
        needed = " + ".join(f"int(size(s) > {WIDTH**i})" for i in range(HEIGHT))
        segments = segments.select(
            "tree", "size", "segment", F.expr(f"if(size > {SEGMENT}, {HEIGHT}, {needed})").alias("height"),
            F.size("s").alias("count"), F.col("s.row").alias("rows"), F.col("s.node").alias("leaves"))
        tiers.append(store(_segment_logs(segments), f"{folder}/tier{len(tiers)}"))
        nodes = tiers[-1].select(
            "tree", F.col("segment").alias("at"), F.ceil(F.col("size") / SEGMENT).alias("size"), F.element_at("log", -1).alias("node"),
            F.lit(None).cast("int").alias("row"))
        if nodes.where("size > 1").isEmpty():
            return tiers


class Log(NamedTuple):
    """The stored log of a table: the tiers over its rows, and those over the groups' roots."""

    rows: list[DataFrame]
    groups: list[DataFrame]


def write_log(leaves: DataFrame, folder: str, group: str = "source", order: Sequence[str] = ("doc_id",), leaf: str = "leaf") -> Log:
    """Build the trees over a table of row digests and store their log below ``folder``.

    Groups are ordered by ``group`` and a group's rows by ``order``, NULL first and
    text by its UTF-8 bytes; rows that are equal in ``order`` by their digests.
    The table's columns are kept with the log (all but maps, which have no order).
    """
    placed = add_positions(
        leaves.select(F.struct(*leaves.columns).alias("row"), F.col(leaf).alias("node"), F.col(group).alias("g"), F.struct(*order).alias("o")),
        ["g", "o", "node"])
    # A tree is known by the position of its first row.  Stored, so that Spark can split the join below for a large group.
    trees = materialize(placed.groupBy(F.col("g").alias("h")).agg(F.min(POS).alias("tree"), F.count(F.lit(1)).alias("size")))
    rows = _write_tiers(placed.join(trees, same(F.col("g"), F.col("h"))).select(
        "tree", (F.col(POS) - F.col("tree")).alias("at"), "size", "node", "row"), f"{folder}/rows")
    roots = add_positions(rows[-1].select("tree", F.element_at("log", -1).alias("node")), ["tree"])
    return Log(rows, _write_tiers(roots.select(
        F.lit(0).cast("long").alias("tree"), F.col(POS).alias("at"), F.col(TOTAL).alias("size"), "node",
        F.struct("tree", F.col("node").alias("subroot")).alias("row")), f"{folder}/groups"))


def _proof() -> str:
    """The siblings of leaf ``i`` on its way up its segment: per level their joined digests before and after it."""
    def step(level: int) -> str:
        node = f"i div {WIDTH**level}"

        def sibling(k: int, side: str) -> str:
            at = f"({node} div {WIDTH} * {WIDTH} + {k})"
            found = f"get(log, int({log_position(level, _last_leaf(level, at))}))"
            return f"if({at} {side} {node} AND {at} * {WIDTH**level} < count, {found}, '')"

        before, after = (", ".join(sibling(k, side) for k in places) for side, places in (("<", range(WIDTH - 1)), (">", range(1, WIDTH))))
        return f"struct(concat({before}) AS before, concat({after}) AS after)"

    return f"slice(array({', '.join(step(level) for level in range(HEIGHT))}), 1, height)"


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(row, top, proof) of every leaf, from what lies ``above`` (tree, segment, top, proof) the last tier."""
    for tier in reversed(tiers):
        proofs = F.expr(f"transform(rows, (row, i) -> struct(row, i, concat({_proof()}, proof) AS proof))")
        leaves = tier.join(above, ["tree", "segment"]).select("tree", "segment", "top", F.explode(proofs).alias("p"))
        above = leaves.select("tree", (F.col("segment") * SEGMENT + F.col("p.i")).alias("segment"), "top", "p.proof")
    return leaves.select("p.row", "top", "p.proof")


def prove(log: Log) -> DataFrame:
    """The logged rows with ``subroot`` (root of the row's group), ``root`` and ``proof``.

    ``proof`` lists, from the leaf up to the root, the joined digests of the
    siblings ``before`` and ``after`` the row's own node.  Columns of these names
    are replaced.  Repeated rows have one proof each; an empty table gives an empty one.
    """
    start = F.array().cast("array<struct<before:string,after:string>>").alias("proof")
    groups = _descend(log.groups, log.groups[-1].select("tree", "segment", F.element_at("log", -1).alias("top"), start))
    above = groups.select("row.tree", F.lit(0).cast("long").alias("segment"), F.struct("row.subroot", F.col("top").alias("root")).alias("top"), "proof")
    found = _descend(log.rows, above)
    kept = [c for c in found.schema["row"].dataType.names if c.lower() not in ("subroot", "root", "proof")]
    return found.select(*[F.col("row")[c].alias(c) for c in kept], "top.subroot", "top.root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof; it equals the published one only for the published row."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof, joined in order."""
    return F.array_join(F.flatten(F.transform(proof, lambda s: F.array(s["before"], s["after"]))), "")
