"""Jobs over the retail invoice lines: ingest, cohorts, RFM and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import cohorts, profiling, rfm
from retentio.session import job_dir
from retentio.sources import retail, store
from retentio.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail lines with a readable purchase time."""
    return retail.valid_lines(raw_lines(spark, data_dir))


def ingested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest (typed table + quarantine) and return the typed table as written."""
    good, _ = retail.ingest(
        raw_lines(spark, data_dir),
        job_dir(spark, "retail_lines"),
        job_dir(spark, "retail_lines_quarantine"),
    )
    return good


def retail_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested_lines(spark, data_dir)


def parse_purchase_dates_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines, or an error naming an unreadable purchase time; writes nothing on failure."""
    parsed = retail.parse_lines_strict(raw_lines(spark, data_dir))
    return store.store(parsed, job_dir(spark, "retail_lines_strict"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(raw_lines(spark, data_dir))


FIRST_ROWS_COLUMNS = ("purchase_time", "order_id", "stock_code", "quantity", "unit_price", "customer_id",
                      "description", "country")


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_rows(lines(spark, data_dir), [F.col(c).asc_nulls_first() for c in FIRST_ROWS_COLUMNS], 5)


def first_rows_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.first_values_per_key(lines(spark, data_dir), "customer_id", "purchase_time", 5)


def notebook_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then cohort retention; the wide percentage matrix is stored as a table.

    The retention cells (one row per cohort and period, so small whatever the
    number of lines) are computed once and stored; the matrix is pivoted from
    them, so the lines are aggregated a single time.  It has a column for every
    period up to the latest one.
    """
    good = ingested_lines(spark, data_dir)
    cells = store.store(cohorts.cohort_retention(good), job_dir(spark, "cohort_retention"))
    last = cells.agg(F.max("cohort_index")).first()[0] or 1
    store.write_version(cohorts.retention_matrix_of(cells, range(1, last + 1)), job_dir(spark, "retention_matrix"))
    return cells


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_activity(lines(spark, data_dir))


def cohort_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_count_matrix(lines(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(lines(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.retention_matrix(lines(spark, data_dir))


def cohort_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_average_price(lines(spark, data_dir))


def average_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.average_price_matrix(lines(spark, data_dir))


def customer_day_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_day_offsets(lines(spark, data_dir))


def cohort_index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_index_lines(lines(spark, data_dir))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_spend(lines(spark, data_dir))


def spend_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.spend_quartiles(lines(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(lines(spark, data_dir))


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_quartiles(rfm.rfm_metrics(lines(spark, data_dir)))


def notebook_rfm_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, score and label every customer; the level table is stored and read back."""
    good = ingested_lines(spark, data_dir)
    levels = rfm.rfm_levels(rfm.rfm_quartiles(rfm.rfm_metrics(good)))
    return store.store(levels, job_dir(spark, "rfm_levels"))


def rfm_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    levels = rfm.rfm_levels(rfm.rfm_quartiles(rfm.rfm_metrics(lines(spark, data_dir))))
    return rfm.rfm_level_summary(levels)


def cohort_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from retentio.operators import approx

    return approx.cohort_activity_approx(lines(spark, data_dir))


def spend_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from retentio.operators import approx

    return approx.spend_quartiles_approx(lines(spark, data_dir))


# The two moments compared by ``rfm_level_migration``.
EARLIER, LATER = "2017-10-17 00:00:00", "2018-10-17 00:00:00"


def rfm_level_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's RFM level a year apart; also stores the number of customers per pair of levels."""
    moved = store.store(rfm.rfm_level_migration(lines(spark, data_dir), EARLIER, LATER), job_dir(spark, "rfm_level_migration"))
    pairs = moved.groupBy("level_before", "level_after").agg(F.count(F.lit(1)).alias("customers"))
    store.write_version(pairs, job_dir(spark, "rfm_level_moves"))
    return moved


def cohort_index_lines_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_index_orders(lines(spark, data_dir))
