"""Shared helpers of the text operators.

The operators work on a table with an id column and a text column.  A row is
one document.  NULL text counts as empty text.  Ids should be unique; where an
operator needs to find a row again after a shuffle it uses the id together
with a 128-bit fingerprint of the text, so repeated ids with different texts
stay apart and exactly repeated rows get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.sources.tables import table_path

#: The ASCII white space characters that separate words.
SPACE = " \t\n\x0b\f\r"

#: For bytes.translate: ASCII letters in lower case, ASCII punctuation and white space as a blank.
PLAIN_WORDS = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the text tables (documents, labels, benchmark) under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fingerprint(value: Column) -> list[Column]:
    """Two independent 64-bit hashes of ``value``; together they tell texts apart at any scale."""
    return [F.xxhash64(value), F.xxhash64(F.lit(1), value)]


def same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` without ASCII punctuation, as UTF-8 bytes."""
    return (text or "").encode("utf-8", "replace").translate(PLAIN_WORDS).split()


def without(text: Column, chars: str, put: str = "") -> Column:
    """``text`` with each of ``chars`` replaced; far cheaper than ``translate`` for characters that are rare or absent."""
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(put))
    return text
