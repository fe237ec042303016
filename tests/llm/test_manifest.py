"""Merkle proofs against a plain recursive tree, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from retentio.llm import manifest

SCHEMA = "doc_id bigint, text string, source string, root string, size int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes`` and each one's siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = range(a // 3 * 3, min(a // 3 * 3 + 3, len(nodes)))
            paths[i] += [nodes[j] for j in run if j != a]
            at[i] = a // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def proofs_of(spark, rows, scratch):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    return manifest.prove(manifest.write_log(leaves, f"{scratch}/manifest-{uuid4().hex}"))


@pytest.mark.parametrize("sizes", [[1], [243, 3, 10], [731, 5, 4, 28, 1]])
def test_proofs_match_a_plain_tree(spark, scratch, sizes):
    names = [None, "B", "a", "é", "😀"]
    rows = [(i * 7 % 1009, None if i % 11 == 0 else f"text {i}\n" * (i % 3), names[s], "clash", i) for s, n in enumerate(sizes) for i in range(n)]
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        trees[r[2]].append((r[0], sha(field(r[0]), field(r[1]))))
    order = [n for n in names if n in trees]
    roots = {n: climb([leaf for _, leaf in trees[n]]) for n in order}
    root, above = climb([roots[n][0] for n in order])
    want = {(n, d): (leaf, roots[n][0], "".join(path + above[k])) for k, n in enumerate(order) for (d, leaf), path in zip(trees[n], roots[n][1])}
    got = proofs_of(spark, rows, scratch).withColumn("joined", manifest.siblings(F.col("proof"))).withColumn(
        "folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn("forged", manifest.folded_root(F.lit("0" * 64), F.col("proof"))).collect()
    assert len(got) == len(rows) and {r.root for r in got} == {root}
    for r in got:
        assert (r.leaf, r.subroot, r.joined) == want[r.source, r.doc_id] and r.folded == root != r.forged


def test_log_positions_follow_from_the_number_of_leaves(spark, scratch):
    rows = [(i, "t", "s", "", 0) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest(F.col("doc_id")))
    segment = manifest.write_log(docs, f"{scratch}/log").rows[0].first()
    nodes = [sha(field(i)) for i in range(100)]
    for level in range(6):
        for i, node in enumerate(nodes):
            last = min((i + 1) * 3**level, 100) - 1
            assert segment.log[level + sum(last // 3**k for k in range(6))] == node
        if len(nodes) > 1:
            nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        else:
            break
    assert segment.log[-1] == nodes[0]


def test_repeated_and_missing_rows(spark, scratch):
    assert proofs_of(spark, [], scratch).count() == 0
    got = proofs_of(spark, [(1, "a", None, "", 0), (1, "a", None, "", 0), (None, None, None, "", 0), (None, "", "", "", 0)], scratch).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 2
