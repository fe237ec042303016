"""Retail invoice lines: parse purchase times, keep good lines, set the rest aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.dates import parse_purchase_time, unreadable_reason
from retentio.sources import store
from retentio.sources.schemas import RETAIL_LINES, RETAIL_PARSED

PARSED_COLUMNS = [f.name for f in RETAIL_PARSED.fields]


def parse_lines(raw: DataFrame) -> DataFrame:
    """Add ``purchase_time`` (NULL when unreadable) and ``reject_reason`` to raw lines."""
    text = F.col("purchase_date")
    return raw.withColumn("purchase_time", parse_purchase_time(text)).withColumn(
        "reject_reason", F.when(F.col("purchase_time").isNull(), unreadable_reason(text))
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Lines whose purchase time reads as a real time, in the typed layout."""
    return parse_lines(raw).where(F.col("purchase_time").isNotNull()).select(*PARSED_COLUMNS)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Lines that cannot be read, with the original text and the reason."""
    return (
        parse_lines(raw)
        .where(F.col("purchase_time").isNull())
        .drop("purchase_time")
        .withColumnRenamed("reject_reason", "reason")
    )


def parse_lines_strict(raw: DataFrame) -> DataFrame:
    """Typed lines, failing the job on the first purchase time that cannot be read.

    A check runs first, so nothing downstream starts on bad input, and the
    error names one offending value; ``raise_error`` guards the rows as well.
    """
    parsed = parse_lines(raw)
    bad = parsed.where(F.col("purchase_time").isNull()).select("purchase_date", "reject_reason").limit(1).collect()
    if bad:
        value = bad[0]["purchase_date"]
        raise ValueError(f"{bad[0]['reject_reason']}: {value!r}")
    guarded = F.when(
        F.col("purchase_time").isNull(),
        F.raise_error(F.concat(F.lit("unreadable purchase_date: "), F.coalesce(F.col("purchase_date"), F.lit("NULL")))),
    ).otherwise(F.col("purchase_time"))
    return parsed.withColumn("purchase_time", guarded.cast("timestamp_ntz")).select(*PARSED_COLUMNS)


def ingest(raw: DataFrame, lines_root: str, quarantine_root: str) -> tuple[DataFrame, DataFrame]:
    """Write valid lines and quarantined lines as new table versions and check the counts.

    Returns the two tables as read back.  Raises if valid + rejected differs
    from the input count.
    """
    good = store.store(valid_lines(raw), lines_root)
    bad = store.store(rejected_lines(raw), quarantine_root)
    n_in = raw.count()
    n_good, n_bad = good.count(), bad.count()
    if n_good + n_bad != n_in:
        raise RuntimeError(f"ingest lost rows: {n_in} in, {n_good} valid, {n_bad} rejected")
    return good, bad


#: How invoice lines are written to CSV and read back without changing a value: quotes are doubled, white space and
#: line breaks stay, NULL is an empty field and empty text a quoted one.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
#: Stands for an empty field while a file is read; a noncharacter, which no text holds.
_NOTHING = "\uffff"


def write_transactions_csv(lines: DataFrame, folder: str) -> None:
    """Write invoice lines as headed CSV files that ``read_transactions_csv`` reads back unchanged."""
    lines.write.mode("errorifexists").options(**CSV_FORMAT).option("nullValue", "").option("emptyValue", '""').csv(folder)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files of invoice lines with the declared types, finding columns by name.

    Columns may be in any order, the same in all files under ``path``; further ones
    are left out.  A missing column, a file with another header and a malformed
    value are errors.  Values may contain line breaks, so a file is read by one task.
    """
    reader = spark.read.options(**CSV_FORMAT).option("multiLine", True)
    header = reader.csv(path).columns
    missing = [name for name in RETAIL_LINES.fieldNames() if name not in header]
    if missing:
        raise ValueError(f"columns missing from {path}: {', '.join(missing)}")
    types = {f.name: f.dataType for f in RETAIL_LINES.fields}
    in_file_order = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    return (
        reader.schema(in_file_order).option("mode", "FAILFAST").option("enforceSchema", False)
        .option("nullValue", _NOTHING).option("emptyValue", "").csv(path).select(*RETAIL_LINES.fieldNames())
    )
