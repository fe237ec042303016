"""Removing lines that many documents share (navigation, licence and boilerplate lines).

Built from SQL functions only.  Texts are never exploded into the shuffle:
line hashes are counted, the hashes over the threshold are joined back to line
positions, and each text is cut once at the positions to drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retentio.llm.common import SPACE, fingerprint, same, text_of
from retentio.session import materialize


def _key(line: Column, min_chars: int) -> Column:
    """Digest of a line's normal form, NULL for a line that always stays.

    Only A-Z count as lower case.  ``lower`` also changes other letters, so
    the line's non-ASCII characters join the digest as they are.
    """
    line = F.btrim(line, F.lit(SPACE))
    others = F.when(F.octet_length(line) > F.char_length(line), F.regexp_replace(line, r"[\x00-\x7F]+", " "))
    return F.when(F.char_length(line) >= min_chars, F.md5(F.concat_ws("\n", F.lower(line), others)))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, doc_id: str = "doc_id", text: str = "text",
    stats: str = "line_stats",
) -> DataFrame:
    """Drop every line whose normal form occurs in at least ``min_docs`` documents.

    The normal form is the line without ASCII white space at its ends and with
    A-Z in lower case.  Lines whose normal form has fewer than ``min_chars``
    characters always stay.  Returns the columns of ``docs`` with the shortened
    text, plus the struct ``stats`` (n_lines before dropping, n_dropped), which
    replaces a column of that name.

    NULL and empty texts are one empty line and come back as empty text.  A
    line repeated inside one document counts once for it; every row counts as
    one document, repeated rows included.  An empty table gives an empty one.
    """
    text_a, text_b = fingerprint(text_of(text))
    # Read twice below: 32 characters a line instead of the texts.
    lines = materialize(docs.select(
        F.col(doc_id).alias("id"), text_a.alias("ta"), text_b.alias("tb"),
        F.transform(F.split(text_of(text), "\n", -1), lambda x: _key(x, min_chars)).alias("keys"),
    ))
    common = (
        lines.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        .groupBy("key").count().where(F.col("count") >= min_docs).select("key")
    )
    # Stored, so that the join below exchanges both sides itself and Spark can split a line that fills a partition.
    common = materialize(common)
    dropped = (
        lines.select("id", "ta", "tb", F.posexplode("keys").alias("at", "key")).where("key is not null")
        .join(common, "key")
        .groupBy("id", "ta", "tb").agg(F.sort_array(F.collect_set("at")).alias("drop"))
    )
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    joined = (
        docs.select(row, F.col(doc_id).alias("i"), text_of(text).alias("t"), text_a.alias("x"), text_b.alias("y"))
        .join(dropped, same(F.col("i"), F.col("id")) & (F.col("x") == F.col("ta")) & (F.col("y") == F.col("tb")), "left")
        .select("row", F.split("t", "\n", -1).alias("lines"), F.coalesce("drop", F.array().cast("array<int>")).alias("drop"))
        .withColumn("edges", F.concat(F.array(F.lit(-1)), "drop", F.array(F.size("lines"))))
    )
    between = F.transform(
        F.sequence(F.lit(0), F.size("drop")),
        lambda i: F.slice(F.col("lines"), F.get("edges", i) + 2, F.get("edges", i + 1) - F.get("edges", i) - 1),
    )
    kept = F.array_join(F.flatten(between), "\n")
    counts = F.struct(F.size("lines").cast("long").alias("n_lines"), F.size("drop").cast("long").alias("n_dropped"))
    return joined.select(
        *[(kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != stats], counts.alias(stats)
    )
