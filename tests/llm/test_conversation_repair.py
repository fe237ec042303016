"""Cheapest repairs against a plain search over all edits; every conversation is made up for the test."""

from __future__ import annotations

import functools
import hashlib
import random
from collections import defaultdict

from retentio.llm import conversation_repair as cr

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, symbols string"
SPACE = " \t\n\x0b\f\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple]) -> tuple:
    """(blank, duplicate, truncated, illegal, cost, audit, repaired) of one conversation in order."""
    turns = [(r if r is not None else " ", t if t is not None else " ") for r, t in turns]
    faults = []
    for i, (role, text) in enumerate(turns):
        words = text.strip(SPACE)
        faults.append("blank" if not words else "duplicate" if (role, text) in turns[:i] else "truncated" if words[-1] not in ".!?" else "")

    @functools.cache
    def best(i: int, last: str, inserted: int) -> tuple:
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def add(cost, letter, after, line, at, fresh):
            rest = best(at, after, fresh)
            if rest:
                found.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 3:
            for role in FOLLOWS[last].replace("s", ""):
                add(5, "I", role, ({"u": "user", "a": "assistant"}[role] + ":",), i, inserted + 1)
        if i < len(turns):
            role, text = turns[i]
            add(2, "D", last, (), i + 1, 0)
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    add(more, "K", role[:1], (f"{role}:{text}",), i + 1, 0)
                for new in FOLLOWS[last].replace("s", ""):
                    add(more + 1, "R", new, ({"u": "user", "a": "assistant"}[new] + f":{text}",), i + 1, 0)
        return min(found) if found else ()

    for i in reversed(range(len(turns))):  # From the end, so that the search never goes deep.
        for last in FOLLOWS:
            best(i, last, 0)
    cost, audit, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return tuple(faults.count(f) for f in ("blank", "duplicate", "truncated")) + (illegal, cost, audit, "\n".join(lines))


def compare(spark, rows):
    found = cr.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(found.turns).collect()}
    report = {r.conv_id: r for r in found.report.collect()}
    talks = defaultdict(list)
    for r in rows:
        talks[r[0]].append(r)
    assert set(report) == set(talks)
    for conv, turns in talks.items():
        turns.sort(key=lambda r: (r[1] is not None, r[1] or 0))
        want, got = plain_repair([r[2:4] for r in turns]), report[conv]
        assert (got.blank, got.duplicate, got.truncated, got.illegal, got.cost, got.audit) == want[:6], (turns, want, got)
        assert digests.get(conv) == (hashlib.sha256(want[6].encode()).hexdigest() if want[6] else None)
        numbers = {r[1] for r in turns} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repairs_are_the_cheapest(spark):
    r = random.Random(5)
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None]
    texts = ["Hello.", "Fine!", "cut off", " \n", "", None, "Why?  "] + [f"Text {i}." for i in range(9)]
    rows = [(c if c else None, None if t == 0 and c % 9 == 0 else t * r.choice([1, 1, 2]) + t * 10, r.choice(roles), r.choice(texts), "x", "y")
            for c in range(150) for t in range(r.randrange(1, 9))]
    compare(spark, rows)


def test_a_long_conversation_is_repaired_in_pieces(spark):
    r = random.Random(6)
    roles = ["user", "assistant", "assistant", "system"]
    rows = [(7, t, roles[t % 2] if r.random() < 0.8 else r.choice(roles), r.choice(["same.", f"text {t}.", f"text {t}", f"text {t}!"]), "", "")
            for t in range(900)]
    compare(spark, rows + [(8, 1, "user", "Hi.", "", "")])


def test_empty_table_and_blank_conversation(spark):
    compare(spark, [(1, 1, "user", " ", "", ""), (1, 2, None, None, "", "")])
    empty = cr.repair(spark.createDataFrame([], SCHEMA))
    assert empty.report.isEmpty() and empty.turns.isEmpty() and cr.conversation_digests(empty.turns).isEmpty()


def test_rules_shorten_frequent_patterns(spark):
    pieces = spark.createDataFrame([("suauaua",)] * 50 + [("uaua",)] * 30 + [("x",)], "symbols string")
    rules = cr.learn_rules(pieces)
    assert rules[0] == "ua"
    short = {r[0]: r[1] for r in pieces.select("symbols", cr.compressed(pieces.symbols, rules)).distinct().collect()}
    assert len(short["suauaua"]) <= 2 and len(short["uaua"]) == 1 and short["x"] == "x"
