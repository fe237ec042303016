"""k-means segmentation of customers on MLlib.

The fit uses ``pyspark.ml.clustering.KMeans`` (k-means|| initialisation) with
the partitioning and the row order inside partitions fixed before fitting,
so one seed gives one answer for a given partition count.  The tolerance is
0, so iterations stop only when no centre moves (or at ``max_iter``): every
centre is then the mean of its points.  Clusters are numbered by ascending
centre on one chosen coordinate (monetary), and the label of a point is the
nearest centre, ties going to the lower number.  Only the k centres reach
the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.operators.features import FEATURES, standard_score
from retentio.session import materialize, shuffle_partitions


def complete_rows(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_centres(
    features: DataFrame,
    cols: Sequence[str] = FEATURES,
    k: int = 3,
    seed: int = 1,
    max_iter: int = 300,
    order_by: str = "monetary",
    key: str = "customer_id",
    partitions: int | None = None,
) -> list[list[float]]:
    """Fitted centres, renumbered by ascending ``order_by`` coordinate."""
    n = partitions or shuffle_partitions(features.sparkSession)
    points = (
        features.where(complete_rows(cols))
        .repartition(n, key)
        .sortWithinPartitions(key)
    )
    assembled = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(points).select("_features")
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features").fit(assembled)
    finally:
        assembled.unpersist()
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    pos = list(cols).index(order_by)
    return sorted(centres, key=lambda c: c[pos])


def nearest_centre(centres: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES) -> Column:
    """Number of the nearest centre (squared Euclidean), ties to the lower number; NULL if a value is NULL."""
    options = []
    for j, c in enumerate(centres):
        dist = sum(((F.col(col) - F.lit(float(v))) * (F.col(col) - F.lit(float(v))) for col, v in zip(cols, c)), F.lit(0.0))
        options.append(F.struct(dist.alias("d"), F.lit(j).alias("c")))
    best = F.array_min(F.array(*options)).getField("c")
    return F.when(complete_rows(cols), best).cast("int")


def assign_clusters(
    features: DataFrame, centres: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES, key: str = "customer_id"
) -> DataFrame:
    return features.select(key, nearest_centre(centres, cols).alias("cluster"))


def centres_table(spark, centres: Sequence[Sequence[float]], cols: Sequence[str] = FEATURES) -> DataFrame:
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType())] + [T.StructField(c, T.DoubleType()) for c in cols]
    )
    return spark.createDataFrame([(j, *c) for j, c in enumerate(centres)], schema)


def fit_clusters(
    features: DataFrame, cols: Sequence[str] = FEATURES, k: int = 3, seed: int = 1, max_iter: int = 300,
    key: str = "customer_id",
) -> DataFrame:
    """One row per cluster: number, size and centre coordinates."""
    centres = fit_centres(features, cols, k, seed, max_iter, key=key)
    sizes = assign_clusters(features, centres, cols, key).where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size")
    )
    table = centres_table(features.sparkSession, centres, cols)
    return table.join(sizes, "cluster", "left").select(
        "cluster", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), *cols
    )


MODEL = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("deviation", T.DoubleType()),
    T.StructField("centres", T.ArrayType(T.DoubleType())),
])


def fit_model(features: DataFrame, cols: Sequence[str] = FEATURES, k: int = 3, seed: int = 1, key: str = "customer_id") -> DataFrame:
    """Scaling and centres as a table to keep: per feature its mean, population deviation and coordinate of every centre."""
    features = materialize(features)
    moments = features.agg(*[F.avg(c).alias(c) for c in cols], *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols]).first()
    means, deviations = [moments[c] for c in cols], [moments[f"{c}_sd"] for c in cols]
    scaled = features.select(key, *_scaled(cols, means, deviations))
    centres = fit_centres(scaled, cols, k, seed, key=key)
    return features.sparkSession.createDataFrame(
        [(c, m, d, [centre[i] for centre in centres]) for i, (c, m, d) in enumerate(zip(cols, means, deviations))], MODEL)


def _scaled(cols: Sequence[str], means: Sequence[float], deviations: Sequence[float]) -> list[Column]:
    return [standard_score(F.col(c), F.lit(m).cast("double"), F.lit(d).cast("double")).alias(c) for c, m, d in zip(cols, means, deviations)]


def apply_model(features: DataFrame, model: DataFrame) -> DataFrame:
    """Scale ``features`` by a kept model (one row per feature) and add ``cluster``, the nearest of its centres."""
    rows = model.collect()
    cols = [r["feature"] for r in rows]
    scaled = {c: x for c, x in zip(cols, _scaled(cols, [r["mean"] for r in rows], [r["deviation"] for r in rows]))}
    centres = list(zip(*[r["centres"] for r in rows]))
    return features.select(*[scaled.get(c, F.col(c)) for c in features.columns]).withColumn("cluster", nearest_centre(centres, cols))
