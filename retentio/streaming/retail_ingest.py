"""Continuous ingest of retail invoice lines with the batch load's parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retentio.sources.retail import PARSED_COLUMNS, parse_lines
from retentio.sources.schemas import RETAIL_LINES
from retentio.sources.store import exists
from retentio.streaming import require_checkpoint, run, trigger_options


def start(
    spark: SparkSession,
    landing: str,
    lines_out: str,
    quarantine_out: str,
    checkpoint: str,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start the two sinks (typed lines, quarantine) over one file stream of raw lines.

    Repeated lines are valid, so lines read again could not be told from new ones:
    an output is only continued from its own checkpoint.
    """
    for out, name in ((lines_out, "lines"), (quarantine_out, "quarantine")):
        require_checkpoint(spark, exists(spark, f"{out}/_spark_metadata"), out, f"{checkpoint}/{name}")
    parsed = parse_lines(spark.readStream.schema(RETAIL_LINES).parquet(landing))
    good = parsed.where(F.col("purchase_time").isNotNull()).select(*PARSED_COLUMNS)
    bad = parsed.where(F.col("purchase_time").isNull()).drop("purchase_time").withColumnRenamed("reject_reason", "reason")
    trig = trigger_options(every=every)
    q1 = (good.writeStream.format("parquet").option("path", lines_out)
          .option("checkpointLocation", f"{checkpoint}/lines").trigger(**trig).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine_out)
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trig).start())
    return [q1, q2]


def run_available(spark: SparkSession, landing: str, lines_out: str, quarantine_out: str, checkpoint: str) -> None:
    """Process every file that has arrived, then stop."""
    for q in start(spark, landing, lines_out, quarantine_out, checkpoint):
        run(q)
