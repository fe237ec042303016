"""Repairing conversations with the cheapest edits.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Blank and repeated turns must go; other turns may be
kept, given another role or deleted, and empty turns may be inserted.

What an edit costs depends only on a turn's role and fault, so a conversation
is a short text over nine symbols.  Frequent pairs of neighbouring symbols are
replaced by new ones, over and over (Re-Pair), which turns the conversations of
the whole table into a small grammar.  Each rule has one table that says, for
every role before it and after it, the least cost and the edits that reach it;
it follows from the tables of the rule's two halves and serves all
conversations.  Edits are kept as a rope, that is as references to the halves'
edits, and written out only for the result.

A long conversation is read in pieces of ``PIECE`` turns.  The task that joins the
pieces keeps one letter per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.llm.common import SPACE, same
from retentio.operators.ranking import POS, add_positions
from retentio.session import materialize

PIECE = 512
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: What was written last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Written by an insertion, or by giving a turn another role.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
LEGAL = {"su", "ua", "au"}


class Path(NamedTuple):
    """The cheapest edits from one role to another; ``rank`` orders the paths that start alike by their edits' letters."""

    cost: int
    rank: int
    rope: tuple | str


Paths = dict[int, dict[int, Path]]


def _best(found: list[tuple[int, int, tuple, tuple | str]]) -> dict[int, Path]:
    """Per end the path of least (cost, order) among ``found`` (end, cost, order, rope)."""
    best: dict[int, tuple] = {}
    for end, cost, order, rope in found:
        if end not in best or (cost, order) < best[end][:2]:
            best[end] = (cost, order, rope)
    ranks = {order: i for i, order in enumerate(sorted(order for _, order, _ in best.values()))}
    return {end: Path(cost, ranks[order], rope) for end, (cost, order, rope) in best.items()}


def joined(paths: dict[int, Path], then: Paths) -> dict[int, Path]:
    """``paths`` continued by ``then``.

    Different ends have different letters, none of which begins with another's,
    so the first half's rank decides before the second half's.
    """
    return _best([
        (end, a.cost + b.cost, (a.rank, b.rank), (a.rope, b.rope)) for mid, a in paths.items() for end, b in then[mid].items()])


def symbol_paths(symbol: str) -> Paths:
    """Paths over one turn: ``x`` must go; s, u, a and o (other) are its role, in capitals if the text is cut off."""
    out = {}
    for start in range(4):
        found, at = [], start
        for inserted in range(3):
            letters, cost = "I" * inserted, INSERT * inserted
            found.append((at, cost + DELETE, letters + "D"))
            if symbol != "x":
                cost += TRUNCATED * symbol.isupper()
                keeps = {"s": SYSTEM if at == START else None, "u": USER, "a": ASSISTANT}.get(symbol.lower())
                if keeps is not None and keeps in (SYSTEM, NEXT[at]):
                    found.append((keeps, cost, letters + "K"))
                found.append((NEXT[at], cost + RELABEL, letters + "R"))
            at = NEXT[at]
        out[start] = _best([(end, cost, (letters,), letters) for end, cost, letters in found])
    return out


def final_audit(paths: dict[int, Path]) -> tuple[int, str]:
    """Cost and letters of the cheapest way to end here, with a last insertion if a user turn is unanswered."""
    ends = [(p.cost + INSERT * (end in (SYSTEM, USER)) + INSERT * (end == SYSTEM), p.rank, p.rope, end) for end, p in paths.items()]
    cost, _, rope, end = min(ends, key=lambda e: e[:2])
    letters, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            todo += [part[1], part[0]]
    return cost, "".join(letters) + "I" * {USER: 1, SYSTEM: 2}.get(end, 0)


def learn_rules(pieces: DataFrame, rounds: int = 8, batch: int = 16) -> list[str]:
    """The most frequent pairs of neighbouring symbols; pair number i becomes symbol ``rule_symbol(i)``.

    Each round counts the pairs of all pieces and takes up to ``batch`` pairs that
    share no symbol.  Only they reach the driver.
    """
    rules: list[str] = []
    patterns = materialize(pieces.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")))
    for _ in range(rounds):
        counted = (
            patterns.select("n", compressed(F.col("symbols"), rules).alias("s")).where("length(s) > 1")
            .select("n", F.explode(F.expr("transform(sequence(1, length(s) - 1), i -> substr(s, i, 2))")).alias("pair"))
            .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * batch).collect())
        taken: set[str] = set()
        for pair in [r.pair for r in counted]:
            if taken.isdisjoint(pair):
                taken |= set(pair)
                rules.append(pair)
        if not counted:
            break
    return rules


def rule_symbol(i: int) -> str:
    return chr(0xE000 + i)


def compressed(symbols: Column, rules: list[str]) -> Column:
    for i, pair in enumerate(rules):
        symbols = F.replace(symbols, F.lit(pair), F.lit(rule_symbol(i)))
    return symbols


def rule_paths(rules: list[str]) -> dict[str, Paths]:
    """The paths of every symbol, from the bottom of the grammar up."""
    known = {s: symbol_paths(s) for s in "xsuaoSUAO"}
    for i, (left, right) in enumerate(rules):
        known[rule_symbol(i)] = {start: joined(paths, known[right]) for start, paths in known[left].items()}
    return known


def _audits(rules: list[str], names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns pieces (conv_id, first, symbols, roles), in order, into each conversation's cost and edits, again in pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, out, kinds = rule_paths(rules), [], None
        conv = paths = None

        def finish() -> None:
            cost, audit = final_audit(paths)
            # What is left has an odd number of turns only if it starts with a system turn, whose slot is 0; users have odd slots.
            row, slot = first, int((len(audit) - audit.count("D")) % 2 == 0)
            for i in range(0, len(audit), PIECE):
                part = audit[i : i + PIECE]
                out.append((conv, i // PIECE, cost, illegal, row, slot, part))
                row, slot = row + len(part) - part.count("I"), slot + len(part) - part.count("D")

        def flushed() -> pa.RecordBatch:
            columns = zip(*out) if out else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            for key, start, symbols, roles in zip(*[c.to_pylist() for c in batch.columns]):
                if paths is None or key != conv:
                    if paths is not None:
                        finish()
                    conv, first, illegal, last, paths = key, start, 0, "", {START: Path(0, 0, "")}
                roles, last = last + roles, roles[-1]
                illegal += sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                for symbol in symbols:
                    paths = joined(paths, known[symbol])
            yield flushed()
            out.clear()
        if paths is not None:
            finish()
            yield flushed()

    return run


class Repair(NamedTuple):
    """``report`` has one row per conversation, ``turns`` one per turn of the repaired conversations."""

    report: DataFrame
    turns: DataFrame


def repair(turns: DataFrame) -> Repair:
    """Find each conversation's faults and its cheapest repair.

    ``turns`` has the columns conv_id, turn, role and text; others are left out.
    Turns are taken by ``turn`` (NULL first), then by role and text digest.  NULL in
    role or text counts as one space, and NULL conv_id is a conversation of its own.
    A turn's fault is the first that holds: blank (nothing but white space),
    duplicate (role and text occur earlier), truncated (no ``.``, ``!`` or ``?`` at the end).

    ``report``: conv_id, gaps (numbers missing between the lowest and the highest
    turn), blank, duplicate, truncated, illegal (neighbouring roles that may not
    follow each other), cost and audit: the letters of the edits, K keep, R other
    role, D delete, I insert; of several cheapest ones the first by letters.

    ``turns``: conv_id, slot (the order; a system turn has 0, user turns odd
    numbers), edit, role and text.  An empty table gives empty ones.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    prints = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b")]
    end = F.right(F.btrim(text, F.lit(SPACE)), F.lit(1))
    letter = F.left(role, F.lit(1))
    placed = add_positions(turns.select(
        "conv_id", "turn", role.alias("role"), *prints, F.when(letter.isin("s", "u", "a"), letter).otherwise("o").alias("letter"),
        (end == "").alias("blank"), (~end.isin(".", "!", "?")).alias("open")), ["conv_id", "turn", "role", "a", "b"])
    # Positions are unique, so this join has no hot key even if one turn is repeated everywhere.
    firsts = placed.groupBy("conv_id", "a", "b").agg(F.min(POS).alias("at")).select("at")
    seen = placed.join(firsts, F.col(POS) == F.col("at"), "left")
    repeated = F.col("at").isNull() & ~F.col("blank")
    cut = F.col("open") & ~F.col("blank") & ~repeated
    symbol = F.when(F.col("blank") | repeated, "x").when(cut, F.upper("letter")).otherwise(F.col("letter"))
    letters = F.sort_array(F.collect_list(F.struct(POS, symbol.alias("symbol"), "letter")))
    count = lambda fault: F.count(F.when(fault, 1))
    pieces = materialize(seen.groupBy("conv_id", F.floor(F.col(POS) / PIECE).alias("piece")).agg(
        letters.alias("s"), F.min(POS).alias("first"), count(F.col("blank")).alias("blank"), count(repeated).alias("duplicate"),
        count(cut).alias("truncated"),
    ).select("conv_id", "first", F.array_join("s.symbol", "").alias("symbols"), F.array_join("s.letter", "").alias("roles"), "blank", "duplicate", "truncated"))

    rules = learn_rules(pieces)
    schema = T.StructType([turns.schema["conv_id"]] + [T.StructField(c, T.LongType()) for c in ("part", "cost", "illegal", "first", "slot")]
                          + [T.StructField("edits", T.StringType())])
    audits = materialize(
        pieces.select("conv_id", "first", compressed(F.col("symbols"), rules).alias("symbols"), "roles")
        .repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(_audits(rules, schema.names), schema))

    spans = turns.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    faults = pieces.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    results = audits.groupBy("conv_id").agg(
        F.max("illegal").alias("illegal"), F.max("cost").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("part", "edits")))["edits"], "").alias("audit"))
    report = spans
    for more in (faults, results):
        more = more.withColumnRenamed("conv_id", "_conv")
        report = report.join(more, same(F.col("conv_id"), F.col("_conv"))).drop("_conv")
    return Repair(report, _applied(turns.select("conv_id", role.alias("role"), text.alias("text"), *prints), placed, audits))


def _applied(texts: DataFrame, placed: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: each edit with the text that it keeps, if any."""
    before = "substr(edits, 1, i - 1)"
    edits = audits.select("conv_id", F.explode(F.expr(f"""transform(sequence(1, length(edits)), i -> struct(
        substr(edits, i, 1) AS edit, first + length(replace({before}, 'I', '')) AS row, slot + length(replace({before}, 'D', '')) AS slot))""")).alias("e"))
    edits = edits.select("conv_id", "e.*").where("edit <> 'D'").withColumn("row", F.expr("if(edit = 'I', NULL, row)"))
    kept = edits.join(placed.select(F.col(POS).alias("row"), F.col("a").alias("x"), F.col("b").alias("y")), "row", "left")
    # Of equal turns only the first is kept, so each text is wanted once.
    texts = texts.groupBy(F.col("conv_id").alias("_conv"), "a", "b").agg(F.first("role").alias("old"), F.first("text").alias("text"))
    found = kept.join(texts, same(F.col("conv_id"), F.col("_conv")) & (F.col("x") == F.col("a")) & (F.col("y") == F.col("b")), "left")
    given = F.when(F.col("slot") % 2 == 1, "user").otherwise("assistant")
    return found.select(
        "conv_id", "slot", "edit", F.when(F.col("edit") == "K", F.col("old")).otherwise(given).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv = running = kind = None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    for batch in batches:
        kind = batch.schema.field(0).type
        for key, line in zip(batch.column(0).to_pylist(), batch.column(1)):
            if running is None or key != conv:
                if running is not None:
                    yield finished()
                conv, running = key, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(line.as_py().encode())
    if running is not None:
        yield finished()


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, read turn by turn, so that no conversation is held in memory."""
    lines = turns.select("conv_id", "slot", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "slot").select("conv_id", "line")
    return ordered.mapInArrow(_digests, T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())]))
