"""Customer features for clustering, their scaling and their distributions.

The six features are recency, frequency and monetary value and the natural
log of each.  Column statistics are one-row aggregates read by the row
expressions as scalar subqueries; quantiles come from exact positions (see ``ranking``).  Each column is
treated on its own and NULL values are ignored by every statistic.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.functions.numeric import positive_log
from retentio.functions.scalars import scalars
from retentio.operators.ranking import interpolate_float, quantile_points
from retentio.session import materialize

FEATURES = ("recency", "frequency", "monetary", "recency_log", "frequency_log", "monetary_log")


def rfm_log_features(metrics: DataFrame, key: str = "customer_id") -> DataFrame:
    """The three metrics as doubles and their logs (NULL for zero or negative metrics)."""
    base = [F.col(c).cast("double").alias(c) for c in ("recency", "frequency", "monetary")]
    logs = [positive_log(F.col(c)).alias(f"{c}_log") for c in ("recency", "frequency", "monetary")]
    return metrics.select(key, *base, *logs)


def _moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        aggs += [
            F.avg(c).alias(f"_mean_{c}"),
            F.stddev_samp(c).alias(f"_sd_{c}"),
            F.stddev_pop(c).alias(f"_sdp_{c}"),
        ]
    return df.agg(*aggs)


def _rescale(df: DataFrame, cols: Sequence[str], expr, fit_on: DataFrame | None = None) -> DataFrame:
    df = materialize(df)
    stat = scalars(_moments(df if fit_on is None else fit_on, cols))
    return df.select(*[expr(c, stat).alias(c) if c in cols else F.col(c) for c in df.columns])


def center_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """x - mean."""
    return _rescale(df, cols, lambda c, s: F.col(c) - s[f"_mean_{c}"])


def scale_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """x / sample standard deviation, not centred; NULL where the deviation is 0 or undefined."""
    return _rescale(df, cols, lambda c, s: F.when(s[f"_sd_{c}"] > 0, F.col(c) / s[f"_sd_{c}"]))


def zscore_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """(x - mean) / sample standard deviation; NULL where the deviation is 0 or undefined."""
    return _rescale(
        df, cols,
        lambda c, s: F.when(s[f"_sd_{c}"] > 0, (F.col(c) - s[f"_mean_{c}"]) / s[f"_sd_{c}"]),
    )


def standard_score(x: Column, mean: Column, deviation: Column) -> Column:
    """(x - mean) / deviation; only centred where the deviation is 0."""
    return F.when(deviation > 0, (x - mean) / deviation).otherwise(x - mean)


def standardize_features(df: DataFrame, cols: Sequence[str] = FEATURES, fit_on: DataFrame | None = None) -> DataFrame:
    """(x - mean) / population standard deviation, both of ``fit_on`` if given; a constant column is only centred."""
    return _rescale(df, cols, lambda c, s: standard_score(F.col(c), s[f"_mean_{c}"], s[f"_sdp_{c}"]), fit_on)


def stacked(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, value) rows of the non-NULL values of ``cols``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select("_p.feature", "_p.value").where(F.col("value").isNotNull())


DESCRIBE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("q25", T.DoubleType()),
    T.StructField("q50", T.DoubleType()), T.StructField("q75", T.DoubleType()),
])


def _quartiles(long: DataFrame) -> dict[str, tuple[int, list[float]]]:
    points = quantile_points(long, "value", (0.25, 0.5, 0.75), group="feature")
    return {g: (n, [interpolate_float(lo, hi, fr) for lo, hi, fr in trip]) for g, (n, trip) in points.items()}


def describe_features(df: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: n, mean, sample deviation, min, interpolated quartiles and max; n is 0 for one without values."""
    long = materialize(stacked(df, cols))
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = _quartiles(long)
    spark = df.sparkSession
    quart = spark.createDataFrame([(f, *vals) for f, (_, vals) in q.items()], DESCRIBE_SCHEMA)
    every = spark.createDataFrame([(c,) for c in cols], "feature string")
    return every.join(stats, "feature", "left").join(F.broadcast(quart), "feature", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def freedman_diaconis_bins(n: int, a: float, b: float, iqr: float, cap: int = 50) -> int:
    """Bin count for an equal-width histogram: range / (2 IQR n^(-1/3)), rounded up, or sqrt(n)."""
    if n < 2 or a == b:
        return 1
    h = 2 * iqr / (n ** (1 / 3))
    bins = int(math.sqrt(n)) if h == 0 else int(math.ceil((b - a) / h))
    return max(1, min(bins, cap))


BIN_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("bin", T.IntegerType()),
    T.StructField("lower", T.DoubleType()), T.StructField("upper", T.DoubleType()),
    T.StructField("_a", T.DoubleType()), T.StructField("_step", T.DoubleType()),
    T.StructField("_bins", T.IntegerType()), T.StructField("_b", T.DoubleType()),
    T.StructField("_total", T.LongType()),
])


def feature_histogram(df: DataFrame, cols: Sequence[str] = FEATURES, bins: int | None = None) -> DataFrame:
    """Equal-width histogram with unit area per feature: bin, lower, upper, n, density.

    Bins are closed on the left except the last, which also holds the maximum;
    values on an edge are placed by comparing with the edges themselves.
    """
    spark = df.sparkSession
    long = materialize(stacked(df, cols))
    ranges = {r["feature"]: r for r in long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("a"), F.max("value").alias("b")).collect()}
    quart = _quartiles(long)
    rows = []
    for f, r in ranges.items():
        n, a, b = int(r["n"]), float(r["a"]), float(r["b"])
        _, (q25, _, q75) = quart[f]
        k = bins or freedman_diaconis_bins(n, a, b, q75 - q25)
        if a == b:
            k = 1
        step = (b - a) / k
        for i in range(k):
            lower = a + i * step
            upper = b if i == k - 1 else a + (i + 1) * step
            rows.append((f, i + 1, lower, upper, a, step, k, b, n))
    grid = spark.createDataFrame(rows, BIN_SCHEMA)
    params = grid.select("feature", "_a", "_step", "_bins", "_b").distinct()
    v, a, step, k = F.col("value"), F.col("_a"), F.col("_step"), F.col("_bins")

    def edge(i: Column) -> Column:
        return F.when(i >= k, F.col("_b")).otherwise(i * step + a)

    raw = F.least(F.when(step > 0, F.floor((v - a) / step)).otherwise(F.lit(0)).cast("int"), k - 1)
    down = F.when((raw > 0) & (v < edge(raw)), raw - 1).otherwise(raw)
    idx = F.when((down < k - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)
    counts = (
        long.join(F.broadcast(params), "feature")
        .select("feature", (idx + 1).alias("bin"))
        .groupBy("feature", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    width = F.col("upper") - F.col("lower")
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature", "bin", "lower", "upper",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(width > 0, F.coalesce(F.col("n"), F.lit(0)) / (F.col("_total") * width)).alias("density"),
    )


DENSITY_PART = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("point", T.IntegerType()),
    T.StructField("part", T.DoubleType()),
])
GRID_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("point", T.IntegerType()),
    T.StructField("x", T.DoubleType()), T.StructField("_norm", T.DoubleType()),
])


def feature_density(df: DataFrame, cols: Sequence[str] = FEATURES, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each feature on ``points`` grid points.

    Bandwidth h = s * n^(-1/5) with the sample deviation s; the grid runs from
    min - 3h to max + 3h.  Each task turns its batch of (value, count) rows
    into partial sums at every grid point with NumPy, so Spark moves only
    ``points`` partial sums per batch, which are then added up by feature and
    point.  Features with h = 0 or undefined give no rows.
    """
    spark = df.sparkSession
    counted = materialize(stacked(df, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("w")))
    stats = counted.groupBy("feature").agg(
        F.sum("w").alias("n"), F.min("value").alias("a"), F.max("value").alias("b"), F.sum(F.col("w") * F.col("value")).alias("total"),
    )
    # The deviation needs the mean first: squares around it lose no digits to a large mean.
    means = stats.select("feature", (F.col("total") / F.col("n")).alias("mean"))
    squares = counted.join(F.broadcast(means), "feature").groupBy("feature").agg(
        F.sum(F.col("w") * (F.col("value") - F.col("mean")) ** 2).alias("squares"))
    stats = stats.join(squares, "feature").collect()
    params: dict[str, tuple[np.ndarray, float]] = {}
    grid_rows = []
    for r in stats:
        f, n = r["feature"], int(r["n"])
        s = math.sqrt(r["squares"] / (n - 1)) if n > 1 else 0.0
        if not s > 0:
            continue
        h = s * n ** (-1 / 5)
        xs = np.linspace(r["a"] - 3 * h, r["b"] + 3 * h, points)
        params[f] = (xs, h)
        norm = n * h * math.sqrt(2 * math.pi)
        grid_rows += [(f, j, float(x), norm) for j, x in enumerate(xs)]
    if not params:
        return spark.createDataFrame([], "feature string, point int, x double, density double")

    def partial_sums(batches):
        for pdf in batches:
            out = []
            for f, g in pdf.groupby("feature"):
                if f not in params:
                    continue
                xs, h = params[f]
                v = g["value"].to_numpy()
                w = g["w"].to_numpy(dtype=float)
                for start in range(0, len(v), 4096):
                    z = (xs[:, None] - v[None, start:start + 4096]) / h
                    part = np.exp(-0.5 * z * z) @ w[start:start + 4096]
                    out.append(pd.DataFrame({"feature": f, "point": np.arange(len(xs), dtype="int32"), "part": part}))
            if out:
                yield pd.concat(out, ignore_index=True)

    sums = counted.mapInPandas(partial_sums, DENSITY_PART).groupBy("feature", "point").agg(F.sum("part").alias("_sum"))
    grid = spark.createDataFrame(grid_rows, GRID_SCHEMA)
    return grid.join(sums, ["feature", "point"], "left").select(
        "feature", "point", "x", (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_norm")).alias("density")
    )
