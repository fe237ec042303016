"""Jobs that turn retail customers into features, summaries and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.operators import clustering, features, rfm
from retentio.plans.retail_jobs import ingested_lines, lines
from retentio.session import job_dir, materialize
from retentio.sources import store


def _log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.rfm_log_features(rfm.rfm_metrics(lines(spark, data_dir)))


def rfm_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log_features(spark, data_dir)


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.center_features(_log_features(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.scale_features(_log_features(spark, data_dir))


def zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.zscore_features(_log_features(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize_features(_log_features(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.describe_features(_log_features(spark, data_dir))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_histogram(_log_features(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_density(_log_features(spark, data_dir))


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.standardize_features(_log_features(spark, data_dir)))


def fit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.fit_clusters(_standardized(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    std = _standardized(spark, data_dir)
    return clustering.assign_clusters(std, clustering.fit_centres(std))


def notebook_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, build and standardise the features, fit three clusters and label every customer.

    The labelled customers and the numbered centres are stored as tables.
    """
    good = ingested_lines(spark, data_dir)
    std = materialize(features.standardize_features(features.rfm_log_features(rfm.rfm_metrics(good))))
    centres = clustering.fit_centres(std)
    store.write_version(clustering.centres_table(spark, centres), job_dir(spark, "rfm_cluster_centres"))
    labelled = std.select(
        "customer_id", clustering.nearest_centre(centres).alias("cluster"), *features.FEATURES
    )
    return store.store(labelled, job_dir(spark, "rfm_clusters"))


# Customers whose first purchase is at or after this time are new.
NEW_SINCE = "2018-01-01 00:00:00"


def label_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and clusters on established customers, keep them, and label everyone with what was kept."""
    totals = rfm.customer_totals(lines(spark, data_dir))
    metrics = rfm.metrics_of(totals, "first_purchase")
    is_new = F.col("first_purchase") >= F.lit(NEW_SINCE).cast("timestamp_ntz")
    customers = materialize(features.rfm_log_features(metrics).join(metrics.select("customer_id", is_new.alias("is_new")), "customer_id"))
    model = store.store(clustering.fit_model(customers.where(~F.col("is_new"))), job_dir(spark, "customer_model"))
    return clustering.apply_model(customers, model).select("customer_id", "is_new", "cluster", *features.FEATURES)
