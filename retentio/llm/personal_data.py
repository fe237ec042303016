"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict formats with their checks find the clear cases.  Generous generators
then propose further, overlapping spans (numbers without a country code,
addresses written with "(at)"), and boosted trees judge each from its format
and its surroundings.  The trees learn from the clear cases, also rewritten in
the looser forms, and from the numbers that fail the checks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.boosting import Trees
from retentio.llm.common import text_of
from retentio.session import materialize

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[str, int, int]
#: The trees and the least score per kind.
Model = tuple[Trees, dict[str, float]]
#: Scores are rounded, so that their counts stay few however many spans there are.
SCORE_DIGITS = 4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and never from inside a number, so a long run of digits is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"(?<![\w.+])\(?[0-9][0-9 ().\-/]{5,28}[0-9](?![\w])")
_AT = re.compile(r"\(at\)|\[at\]", re.IGNORECASE)
_LOOSE_MAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]{2,63}){1,5}", re.IGNORECASE)
_CUES = [re.compile(x, re.IGNORECASE) for x in (r"tel|phone|call|fax|mobil|ruf", r"card|visa|pay|kart|tarjeta|carte", r"mail|contact|kontakt|write", r"\bip\b|host|server|addr", r"date|order|page|no\.|nr\.|#")]


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) in code points of everything that has the exact format and passes its check."""
    out: list[Span] = []
    end = 0
    at = text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            out.append(("email", start, domain.end()))
        end = domain.end() if domain else at + 1
        at = text.find("@", end)
    out += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return out


def candidates(text: str) -> list[Span]:
    """Proposed further spans; they may overlap each other and the strict ones."""
    out: list[Span] = [("email", *m.span()) for m in _LOOSE_MAIL.finditer(text)] if _AT.search(text) else []
    for m in _NUMBER.finditer(text):
        n = sum(map(str.isdigit, m[0]))
        if n >= 7:
            out.append(("ip" if m[0].count(".") == 3 and n <= 12 else "card" if n >= 16 else "phone", *m.span()))
    return out


def features(text: str, span: Span) -> list[float]:
    """The format of a span and what stands around it, without the outcome of any check."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    groups = re.findall("[0-9]+", value)
    sizes = [len(g) for g in groups] or [0]
    return [
        KINDS.index(kind), len(value), sum(sizes), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes),
        *[value.count(c) for c in " -./("], before[-1:].isalpha(), before[-1:] in ("\"", "'", "=", "$", "#"), after[:1].isalpha(),
        *[bool(cue.search(before)) for cue in _CUES],
    ]


def _loosened(text: str, span: Span) -> tuple[str, Span] | None:
    """The text with one strict span rewritten in the looser form that a generator proposes."""
    kind, start, end = span
    value = text[start:end]
    if kind == "email":
        value = value.replace("@", " (at) ")
    elif kind == "phone":
        value = re.sub(r"^\+[0-9]{1,3}[ -]?", "", value)
    else:
        return None
    changed = text[max(0, start - 40) : start] + value + text[end : end + 10]
    start = min(start, 40)
    return changed, (kind, start, start + len(value))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proposed spans of whole texts with their features: right if a strict span agrees, also in looser form, wrong if the checks fail."""
    names = ["text", "start", "kind", "right", "features"]
    for batch in batches:
        rows = []
        for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            strict = strict_spans(text)
            for span in strict:
                loose = _loosened(text, span)
                if loose:
                    rows.append((key, -span[1], span[0], 1, features(*loose)))
            for span in candidates(text):
                clear = any(s < span[2] and span[1] < e for _, s, e in strict)
                rows.append((key, span[1], span[0], int(clear), features(text, span)))
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types, strict=True)], names)


def lowest_threshold(scores: Iterable[tuple[float, int, int]], precision: float) -> float:
    """The lowest score from which at least ``precision`` of all spans are right, from (score, right, all) counts.

    Spans of one score are accepted or refused together.  Infinite if no score will do.
    """
    best, right, total = float("inf"), 0, 0
    for score, r, n in sorted(scores, reverse=True):
        right, total = right + r, total + n
        if right >= precision * total:
            best = score
    return best


def _scored(trees: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = trees.predict(np.array(batch.column(2).to_pylist(), float)).round(SCORE_DIGITS)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores)], ["kind", "right", "score"])
    return run


def fit(docs: DataFrame, max_examples: int = 20_000, precision: float = 0.99, doc_id: str = "doc_id", text: str = "text") -> Model | None:
    """The trees, and for each kind the score from which a proposed span counts.

    Examples come from all whole texts.  The trees learn from ``max_examples`` of
    them at most, taken in the order of a hash, from three quarters of the
    texts.  All examples of the other texts set the thresholds: ``precision`` of
    the spans accepted there are right.  None if no span can be learned.
    """
    content = text_of(text)
    with_numbers = docs.where(content.rlike("[0-9]{3}|@|[(\\[][aA][tT][)\\]]")).select(F.xxhash64(doc_id, content).alias("key"), content.alias("text"))
    found = materialize(with_numbers.mapInArrow(_examples, "text bigint, start bigint, kind string, right bigint, features array<double>"))
    held = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    order = F.xxhash64("text", "start", "kind")
    # Only hashes are compared to find the last example to take, so that no task sends features in vain.
    last = found.where(~held).select(order.alias("h")).orderBy("h").limit(max_examples).agg(F.max("h")).first()[0]
    rows = found.where(~held & (order <= last)).select("features", "right").collect() if last is not None else []
    y = np.array([r.right for r in rows], float)
    if not len(y) or y.min() == y.max():
        return None
    trees = Trees().fit(np.array([r.features for r in rows], float), y)
    counted = found.where(held).select("kind", "right", "features").mapInArrow(_scored(trees), "kind string, right bigint, score double").groupBy(
        "kind", "score").agg(F.sum("right").alias("right"), F.count(F.lit(1)).alias("n")).collect()
    return trees, {k: max(lowest_threshold([(r.score, r.right, r.n) for r in counted if r.kind == k], precision), 0.5) for k in KINDS}


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2])))


def _scan(model: Model | None, id_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, every = [], []
            for text in batch.column(1).to_pylist():
                own = strict_spans(text)
                more = [c for c in candidates(text) if not any(s < c[2] and c[1] < e for _, s, e in own)] if model else []
                if more:
                    scores = model[0].predict(np.array([features(text, c) for c in more], float)).round(SCORE_DIGITS)
                    # Of overlapping proposals the most likely one stays.
                    for score, c in sorted(zip(scores.tolist(), more, strict=True), key=lambda x: (-x[0], x[1])):
                        if score >= model[1][c[0]] and not any(s < c[2] and c[1] < e for _, s, e in own):
                            own = [*own, c]
                strict.append(_listed(strict_spans(text)) if more else _listed(own))
                every.append(_listed(own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, pa.string()), pa.array(every, pa.string())], [id_name, "strict_spans", "spans"])
    return run


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """(``doc_id``, strict_spans, spans) for every row of ``docs``.

    Both list spans as ``kind:start:end``, comma-joined, by kind and start; the
    positions count characters and the end is exclusive.  ``strict_spans`` has
    the exact formats only, ``spans`` also what the trees accept.  NULL and
    empty texts have none.
    """
    model = fit(docs, doc_id=doc_id, text=text, **options)
    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), text_of(text).alias("_text")).mapInArrow(
        _scan(model, doc_id), f"`{doc_id}` {id_type}, strict_spans string, spans string")
