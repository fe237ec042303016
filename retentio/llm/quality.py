"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Built from SQL functions only.  Each document gets plain text measures.  Base
rules with fixed limits reject the obvious cases.  The cutoffs of the other
measures are chosen on documents labelled good: a cutoff is used only if an
exact binomial test shows that it rejects at most the allowed share of good
documents of that stratum.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import SPACE, text_of, without

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Measure -> cutoffs from lenient to strict.  A document is rejected above the cutoff.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1],
    "duplicate_line_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated_word_share": [0.3, 0.25, 0.2, 0.15, 0.1],
    "capital_share": [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "mean_word_chars": [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0],
}


def with_measures(docs: DataFrame, text: str = "text", name: str = "measures") -> DataFrame:
    """Add the struct ``name`` with the counts and shares that the rules use.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the
    words covered by runs of eight words that occur at least twice in the text.
    Equal runs are found by sorting the text's own run hashes, so nothing is
    shuffled and a long text costs n log n.  NULL text has no words.

    The struct comes out of an explode of one element, because Spark moves
    filters on plain columns below the steps and would repeat all of them there.
    """
    kept = [c for c in docs.columns if c != name]
    t = F.col("_t")
    step = docs.select(F.struct(*[F.col(c) for c in kept]).alias("_row"), text_of(text).alias("_t"))
    step = step.withColumn("_b", without(t, SPACE[1:], " "))
    step = step.withColumn("_w", F.array_remove(F.split("_b", " "), ""))
    n = F.size("_w")
    step = step.withColumn("_n", n.cast("long"))
    # Hashes of runs of 2, 4 and 8 words, each from two of the shorter ones.
    size = 1
    while size < WINDOW:
        later = F.slice("_w", F.lit(1 + size), F.greatest(F.size("_w") - size, F.lit(0)))
        pairs = F.zip_with(F.slice("_w", F.lit(1), F.size(later)), later, lambda a, b: F.xxhash64(a, b))
        step = step.withColumn("_w", pairs)
        size *= 2
    step = step.withColumnRenamed("_w", "_runs")
    # Only texts with a repeated run pay for the sort.
    repeated = F.size(F.array_distinct("_runs")) < F.size("_runs")
    placed = F.when(repeated, F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    step = step.withColumn("_s", placed)
    here = F.filter(F.col("_s"), lambda x, i: (x["h"] == F.get("_s", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("_s", F.greatest(i - 1, F.lit(0)))["h"])))
    step = step.withColumn("_at", F.sort_array(F.transform(here, lambda x: x["i"])))
    covered = F.aggregate(
        F.col("_at"), F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    step = step.withColumn("_lines", F.filter(F.split(t, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != ""))
    step = step.withColumn("_c", F.struct(
        F.char_length(without(F.col("_b"), " ")).cast("long").alias("word_chars"),
        (F.char_length(t) - F.char_length(without(t, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"),
        F.char_length(F.regexp_replace(t, "[^A-Z]+", "")).alias("n_capitals"),
    ))
    c, words = F.col("_c"), F.greatest(F.col("_n"), F.lit(1))
    return step.select(*[F.col("_row")[x].alias(x) for x in kept], F.explode(F.array(F.struct(
        F.col("_n").alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        c["n_dup_lines"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
        (c["n_symbols"] / words).alias("symbols_per_word"),
        (c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1))).alias("duplicate_line_share"),
        (c["n_repeat_words"] / words).alias("repeated_word_share"),
        (c["n_capitals"] / F.greatest(c["word_chars"], F.lit(1))).alias("capital_share"),
        (c["word_chars"] / words).alias("mean_word_chars"),
    ))).alias(name))


def base_failed(measures: Column) -> Column:
    """Fewer than 20 words, or more than 30 % of the words in repeated runs."""
    return (measures["n_words"] < 20) | (100 * measures["n_repeat_words"] > 30 * measures["n_words"])


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed from the largest term outwards.

    Terms too small to change the sum are left out, so the work grows with the
    square root of ``n``.
    """
    if k >= n:
        return 1.0
    log = lambda i: (
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    )
    top = min(k, int((n + 1) * p))
    least = log(top) - 50
    terms = lambda places: (math.exp(x) for x in takewhile(lambda x: x > least, map(log, places)))
    return min(1.0, math.fsum(chain(terms(range(top, -1, -1)), terms(range(top + 1, k + 1)))))


def certified_cutoff(cutoffs: list[float], rejected: Iterable[int], n: int, max_rejected: float, error: float) -> float | None:
    """The strictest cutoff that provably rejects at most ``max_rejected`` of the good documents.

    ``rejected`` holds, per cutoff from lenient to strict, how many of ``n``
    good documents it rejects.  Cutoffs are tested in that order and the first
    failure ends the search, which keeps the chance of any wrong acceptance in
    the sequence at ``error``.
    """
    best = None
    for cutoff, k in zip(cutoffs, rejected, strict=True):
        if n == 0 or binomial_tail(k, n, max_rejected) > error:
            break
        best = cutoff
    return best


def fit_cutoffs(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", max_rejected: float = 0.05, error: float = 0.05,
    doc_id: str = "doc_id", text: str = "text",
) -> dict[str, dict[str, float]]:
    """Choose cutoffs per stratum: {stratum value: {measure: cutoff}}.

    ``labels`` has the document id and ``quality`` (1: good).  The share
    ``max_rejected`` is divided by the number of measures, and ``error`` by the
    number of (stratum, measure) pairs tested, so both hold for all rules of a
    stratum and for all strata together.  All documents labelled good count.
    Strata with too few of them get no cutoffs.
    """
    good = labels.where(F.col("quality") == 1).select(F.col(doc_id).alias("_good")).distinct()
    measured = with_measures(docs.select(F.col(doc_id).alias("id"), F.col(stratum).cast("string").alias("s"), F.col(text).alias("text")), name="m")
    m = F.col("m")
    levels = F.array(*[sum((m[name] > c).cast("int") for c in cutoffs) for name, cutoffs in CUTOFFS.items()])
    # Documents that the base rules reject anyway say nothing about the further cutoffs.
    # Texts are measured before the join, so that it moves a few numbers per document and no text.
    rows = measured.where(~base_failed(m) & F.col("s").isNotNull()).select("id", "s", levels.alias("levels"))
    counted = rows.join(good, F.col("id") == F.col("_good")).select("s", F.posexplode("levels").alias("rule", "level")).groupBy("s", "rule", "level").count()
    # One row per stratum, measure and level, however many documents there are.
    names = list(CUTOFFS)
    found: dict[str, dict[str, dict[int, int]]] = {}
    for s, rule, level, k in counted.collect():
        found.setdefault(s, {}).setdefault(names[rule], {})[level] = k
    # A document of level n lies above the n strictest cutoffs.
    out: dict[str, dict[str, float]] = {}
    for s, rules in found.items():
        for rule, by_level in rules.items():
            cutoffs, total = CUTOFFS[rule], sum(by_level.values())
            above = [sum(k for level, k in by_level.items() if level >= len(cutoffs) - i) for i in range(len(cutoffs))]
            best = certified_cutoff(cutoffs, above, total, max_rejected / len(CUTOFFS), error / len(CUTOFFS) / len(found))
            if best is not None:
                out.setdefault(s, {})[rule] = best
    return out


def accepted(measures: Column, stratum: Column, cutoffs: dict[str, dict[str, float]]) -> Column:
    """True where a document passes the base rules and its stratum's cutoffs."""
    bad = base_failed(measures)
    for value, rules in sorted(cutoffs.items()):
        over = F.lit(False)
        for rule, cutoff in sorted(rules.items()):
            over = over | (measures[rule] > cutoff)
        bad = bad | (F.coalesce(stratum.cast("string") == value, F.lit(False)) & over)
    return ~bad


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", name: str = "measures", verdict: str = "kept", **options) -> DataFrame:
    """``docs`` with the struct ``name`` of measures and the boolean ``verdict``.

    NULL and empty texts have no words and are rejected by the base rules.  A
    NULL stratum is judged by the base rules alone.  With an empty table of
    labels only the base rules apply.
    """
    cutoffs = fit_cutoffs(docs, labels, stratum, **options)
    measured = with_measures(docs.select(*[c for c in docs.columns if c != verdict]), options.get("text", "text"), name)
    return measured.withColumn(verdict, accepted(F.col(name), F.col(stratum), cutoffs))
