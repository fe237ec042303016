"""Groups of documents that are exact or near copies of each other.

Every text gets a BagMinHash signature, cut into bands; texts that agree in a
band meet in a bucket and are compared exactly by the overlap of their word
shingles.  Groups are the connected components of the pairs that are similar
enough.

A bucket does not compare all its members with each other.  First each member
meets the bucket's first text, which joins nearly everything that belongs
together.  Then the members outside the bucket's largest group so far are
compared with all those that are not in their own group.  Pairs inside a group
are left out, as they could not change the groups.

Where more than 32 members of a bucket are outside, each first meets four texts
of the largest group and four others, which joins most of them cheaply.  Those
that are still outside are then compared with the whole bucket, in cells of
bounded size: a cell holds the shingles of one part of the bucket in an index
and looks up the texts of another, so no pair is written down and none is left
out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm import bag_minhash
from retentio.llm.common import plain_words, text_of
from retentio.session import job_dir, materialize
from retentio.sources.store import store

#: Members outside a bucket's largest group up to which they are compared with the whole bucket.
FEW = 32
#: Texts of the largest group, and as many others, that each meets first where there are more.
PICKS = 4
#: Shingles on either side of a cell, which bounds the memory of a comparison (about 6 MB of text).
CELL = 1_000_000


def _profile(components: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                words = [plain_words(x) for x in part.column(1).to_pylist()]
                digests = [hashlib.blake2b(b" ".join(w), digest_size=16).digest() for w in words]
                sets = [bag_minhash.shingles(w) for w in words]
                keys = bag_minhash.bands(bag_minhash.signatures(sets, components), rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(digests, pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(list(keys), pa.list_(pa.int64()))],
                    ["node", "digest", "size", "bands"],
                )
    return run


def _similar(threshold: float):
    """Pairs (a, b, text of a, text of b) whose overlap reaches ``threshold``; rows with the same a follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x = x.as_py()
                if own is None or x != last:
                    last, own = x, bag_minhash.counted(bag_minhash.text_shingles(x))
                keep.append(bag_minhash.shared(own, bag_minhash.counted(bag_minhash.text_shingles(y.as_py()))) >= threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _groups_alike(threshold: float):
    """Links (a, b) between the groups of a cell: each text that asks is looked up in an index of all the others."""
    def run(cell: pa.Table) -> pa.Table:
        asks, others = cell.filter(cell["asks"]), cell.filter(pc.invert(cell["asks"]))
        a, b = set(), others["part"].to_pylist()
        if b and asks.num_rows:
            sets = [bag_minhash.counted(bag_minhash.text_shingles(x.as_py())) for x in others["text"]]
            owner = np.repeat(np.arange(len(sets)), [len(x) for x, _ in sets])
            shingle, times = (np.concatenate(x) for x in zip(*sets, strict=True))
            order = np.argsort(shingle)
            shingle, times, owner = shingle[order], times[order], owner[order]
            total = np.bincount(owner, times, len(sets))
            for text, part in zip(asks["text"], asks["part"].to_pylist(), strict=True):
                own, n = bag_minhash.counted(bag_minhash.text_shingles(text.as_py()))
                first = np.searchsorted(shingle, own)
                found = np.searchsorted(shingle, own, "right") - first
                at = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
                both = np.bincount(owner[at], np.minimum(times[at], np.repeat(n, found)), len(sets))
                alike = both / np.maximum(total + n.sum() - both, 1) >= threshold
                a |= {(part, b[i]) for i in np.flatnonzero(alike) if b[i] != part}
        kind = cell.schema.field("part").type
        return pa.table({"a": pa.array([x for x, _ in a], kind), "b": pa.array([y for _, y in a], kind)})
    return run


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass points every node to the first node, in a random order, within
    two steps.  The links between the nodes pointed to go on to the next pass.
    A star is done in one pass, and chains shrink by a constant factor.

    The links left after a pass are stored as a table, whose size Spark reads from
    its files.  For a checkpoint it keeps the product of the sizes of all joined
    tables, a number whose digits grow fivefold with each pass until the driver
    cannot hold them.  The joins are merge joins, as tables with few bytes on disk
    may have too many rows for a broadcast.
    """
    kept = lambda rows: store(rows.distinct(), job_dir(links.sparkSession, "links"))
    edges = kept(links.where("a <> b").select("a", "b"))
    names, turn = None, 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("to"))
        both = edges.union(edges.select("b", "a"))
        near = materialize(both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a"))).alias("first")))
        far = both.join(near.select(F.col("a").alias("b"), "first").hint("merge"), "b").groupBy("a").agg(F.min("first").alias("other"))
        step = materialize(far.select(F.col("a").alias("node"), F.col("other")["to"].alias("to")))
        if names is None:
            names = step.select("node", F.col("to").alias("component"))
        else:
            names = names.join(step.select(F.col("node").alias("component"), "to"), "component", "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        moved = edges.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")).hint("merge"), "a").join(
            step.select(F.col("node").alias("b"), F.col("to").alias("y")).hint("merge"), "b")
        edges = kept(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        turn += 1
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = names.groupBy("component").agg(F.min("node").alias("smallest"))
    return materialize(names.join(smallest, "component").select("node", F.col("smallest").alias("component")))


def _in_group(rows: DataFrame, node: str, groups: DataFrame, name: str = "part") -> DataFrame:
    """``rows`` with the group of ``node``; a node without links is a group of its own."""
    found = groups.select(F.col("node").alias("_node"), F.col("component").alias("_part"))
    return rows.join(found, rows[node] == found["_node"], "left").withColumn(name, F.coalesce("_part", node)).drop("_node", "_part")


def _mixed(members: DataFrame) -> DataFrame:
    """``members`` (bucket, centre, node, size, part) of buckets with several groups, and whether each is outside the largest.

    The first text is left out, as all the others have met it.
    """
    main = materialize(
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.mode("part", True).alias("main"), F.min("part").alias("low"), F.max("part").alias("high"))
        .where("n > 2 and low < high").select("bucket", "main"))
    return materialize(members.where("node <> centre").join(main, "bucket").withColumn("outside", F.col("part") != F.col("main")))


def _between_groups(members: DataFrame, alike: Column) -> tuple[DataFrame, DataFrame]:
    """(pairs (x, y) that share a bucket but no group, buckets too large for all of their pairs to be among them)."""
    inside = _mixed(members)
    pick = lambda out, i: F.min(F.when(F.col("outside") == out, F.struct(F.xxhash64("node", "bucket", F.lit(i)).alias("h"), "node", "size", "part")))
    buckets = materialize(inside.groupBy("bucket").agg(
        F.count_if("outside").alias("n"), F.array(*[pick(out, i) for out in (True, False) for i in range(PICKS)]).alias("picks")))
    outside = inside.where("outside").select(
        "bucket", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("part").alias("other_part"))
    few = outside.join(buckets.where(F.col("n") <= FEW).select("bucket"), "bucket").join(inside, "bucket").where(~F.col("outside") | (F.col("node") < F.col("other")))
    large = buckets.where(F.col("n") > FEW)
    many = outside.join(large.select("bucket", F.inline(F.array_distinct(F.array_compact("picks")))), "bucket")
    pairs = [met.where((F.col("part") != F.col("other_part")) & alike).select(F.least("node", "other").alias("x"), F.greatest("node", "other").alias("y")) for met in (few, many)]
    return pairs[0].union(pairs[1]).distinct(), large.select("bucket")


def _across_cells(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between groups: every member outside its bucket's largest group against the whole bucket."""
    inside = _mixed(members)
    parts = lambda size: F.ceil(F.coalesce(F.sum(size), F.lit(0)) / CELL).cast("int")
    cut = inside.groupBy("bucket").agg(parts(F.when(F.col("outside"), F.col("size"))).alias("rows"), parts(F.col("size")).alias("columns")).where("rows > 0")
    rows = inside.join(cut, "bucket").join(texts, "node")
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = rows.where("outside").select("bucket", own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("asks"), "part", "text")
    asked = rows.select("bucket", every("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("asks"), "part", "text")
    id_type = members.schema["part"].dataType.simpleString()
    return asking.union(asked).groupBy("bucket", "i", "j").applyInArrow(_groups_alike(similarity), f"a {id_type}, b {id_type}")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after joining those that ``links`` (a, b) between groups connect."""
    joined = connected_components(links)
    # Nodes without a link so far may have one now.
    nodes = groups.select("node", "component").union(joined.join(groups, "node", "left_anti").select("node", F.col("node").alias("component")))
    return materialize(_in_group(nodes, "component", joined).select("node", F.col("part").alias("component")))


def near_duplicate_groups(
    docs: DataFrame, similarity: float = 0.8, components: int = 96, rows: int = 4, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(``doc_id``, group_id) for every row of ``docs``; group_id is the smallest id of the group.

    Words are compared without case and ASCII punctuation, in shingles of five.
    At the defaults two texts of similarity 0.8 miss each other in all bands
    with a probability of 3 in a million.  Texts with the same words are always
    one group; so are texts without any words.  Rows that share an id form one
    group, as versions of one document.  Rows without an id get a NULL group.
    """
    own = docs.select(F.col(doc_id).alias("node"), text_of(text).alias("text")).where(F.col("node").isNotNull())
    id_type = own.schema["node"].dataType.simpleString()
    profiles = materialize(own.mapInArrow(_profile(components, rows), f"node {id_type}, digest binary, size bigint, bands array<bigint>"))
    # One text of each set with the same words goes on.
    copies = profiles.groupBy("digest").agg(F.min(F.struct("node", "size", "bands")).alias("c"))
    copies = materialize(copies.select("digest", F.col("c.node").alias("first"), "c.size", "c.bands"))

    members = copies.select(F.col("first").alias("node"), "size", F.explode(F.array_distinct("bands")).alias("bucket"))
    shared = materialize(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("centre")).where("n > 1").drop("n"))
    members = materialize(members.join(shared, "bucket"))
    # Texts of very different lengths cannot be similar enough.
    alike = F.least("size", "other_size") >= F.greatest("size", "other_size") * similarity

    def linked(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(own.select(F.col("node").alias("y"), F.col("text").alias("ty")), "y").join(
            own.select(F.col("node").alias("x"), F.col("text").alias("tx")), "x")
        return materialize(compared.select("x", "y", "tx", "ty").mapInArrow(_similar(similarity), f"a {id_type}, b {id_type}"))

    first = linked(members.where("node <> centre").select(F.col("centre").alias("x"), F.col("node").alias("y")).distinct())
    several = profiles.groupBy("node").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low < high").select("node")
    versions = profiles.join(several, "node").join(copies, "digest").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(first.union(versions))
    pairs, large = _between_groups(materialize(_in_group(members, "node", groups)), alike)
    second = linked(pairs)
    if not second.isEmpty():
        groups = _merged(groups, _in_group(_in_group(second, "a", groups, "x"), "b", groups, "y").select(F.col("x").alias("a"), F.col("y").alias("b")))
    if not large.isEmpty():
        rest = materialize(_in_group(members.join(large, "bucket", "left_semi"), "node", groups))
        third = materialize(_across_cells(rest, own, similarity).distinct())
        if not third.isEmpty():
            groups = _merged(groups, third)

    named = materialize(_in_group(copies.select("digest", "first"), "first", groups).select("digest", F.col("part").alias("group_id")))
    found = profiles.select("node", "digest").join(named, "digest").select(F.col("node").alias(doc_id), "group_id")
    return found.union(docs.where(F.col(doc_id).isNull()).select(doc_id, F.col(doc_id).alias("group_id")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays, rows without an id too.

    Rows that repeat a kept id are reduced to one.
    """
    groups = near_duplicate_groups(docs, doc_id=doc_id, **options)
    keepers = materialize(groups.where(F.col(doc_id) == F.col("group_id")).groupBy(F.col(doc_id).alias("_keep")).agg(F.count(F.lit(1)).alias("_rows")))
    kept = docs.join(keepers, docs[doc_id] == keepers["_keep"], "left_semi")
    if not keepers.where("_rows > 1").isEmpty():
        kept = kept.dropDuplicates([doc_id])
    return kept.unionByName(docs.where(F.col(doc_id).isNull()))
