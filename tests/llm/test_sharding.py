"""Shards along a Hilbert curve, on small rows made up for the tests."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import pytest

from retentio.llm import sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, size bigint, row string, shard string, curve string"


def docs_of(spark, n):
    langs, sources = ["en", "en", "en", "fr", None], ["hot"] * 8 + ["a", "b", "c", None]
    rows = [(i, f"t{i % 7}", langs[i % 5], sources[i % 12], i * i % 101, "x", "y", "z") for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("dimensions, bits", [(1, 3), (2, 3), (3, 2), (4, 1)])
def test_the_curve_visits_every_cell_and_moves_to_a_neighbour(spark, dimensions, bits):
    grid = list(itertools.product(range(1 << bits), repeat=dimensions))
    names = [f"c{i}" for i in range(dimensions)]
    points = spark.createDataFrame(grid, ", ".join(f"{n} int" for n in names))
    path = [tuple(r)[:-1] for r in sorted(points.withColumn("at", sharding.curve_index([points[n] for n in names], bits)).collect(), key=lambda r: r.at)]
    assert sorted(path) == sorted(grid)
    assert all(sum(abs(x - y) for x, y in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


@pytest.mark.parametrize("n", [0, 1, 5, 333])
def test_shards_hold_every_row_in_equal_numbers(spark, n):
    got = sharding.shard(docs_of(spark, n), ["source", "lang", "size"], shards=16).collect()
    assert sorted(r.doc_id for r in got) == list(range(n)) and all(r.row == "x" and r.curve == "z" for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    counts = [len(slots[i]) for i in range(16)]
    assert sum(counts) == n and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repeated_rows_each_get_a_slot(spark):
    docs = docs_of(spark, 6)
    got = sharding.shard(docs.union(docs), ["lang", "size"], shards=3).collect()
    assert len({(r.shard, r.slot) for r in got}) == len(got) == 12
    assert set(Counter(r.doc_id for r in got).values()) == {2}


def test_a_shard_covers_little_of_every_column(spark):
    rows = [(i, None, f"l{i % 16:02}", f"s{i // 16 % 16:02}", i // 256, "", "", "") for i in range(4096)]
    got = sharding.shard(spark.createDataFrame(rows, SCHEMA), ["source", "lang", "size"], shards=64, bits=4).collect()
    seen = defaultdict(set)
    for r in got:
        for c in ("source", "lang", "size"):
            seen[c, r[c]].add(r.shard)
    # A filter on any one column reads a quarter of the 64 shards; sorting by one column would need all for the others.
    assert max(len(s) for s in seen.values()) == 16


def test_written_shards_are_read_alone(spark, scratch):
    sharded = sharding.shard(docs_of(spark, 200), ["source", "lang"], shards=4)
    sharding.write_shards(sharded, f"{scratch}/shards", rows_per_file=20)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select(sharded.columns).exceptAll(sharded).isEmpty() and back.count() == 200
    assert len(back.inputFiles()) >= 10 and {f.split("shard=")[1][0] for f in back.where("shard = 2").select("doc_id", "_metadata.file_path").toPandas().file_path} == {"2"}
