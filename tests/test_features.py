"""Feature scaling, histograms, densities and clusters on small built inputs and real tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from retentio.operators import clustering, features
from retentio.plans import feature_jobs
from tests.conftest import data_dir

COLS = ["x"]


def frame(spark, values):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "customer_id string, x double")


def column(df, name="x"):
    return [r[name] for r in df.orderBy("customer_id").collect()]


def test_zscore_and_standardize_examples(spark):
    df = frame(spark, [1.0, 2.0, 3.0])
    assert column(features.zscore_features(df, COLS)) == pytest.approx([-1.0, 0.0, 1.0])
    assert column(features.standardize_features(df, COLS)) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_constant_column(spark):
    df = frame(spark, [4.0, 4.0, None])
    assert column(features.zscore_features(df, COLS)) == [None, None, None]
    assert column(features.standardize_features(df, COLS)) == [0.0, 0.0, None]


def test_log_features_guard_nonpositive(spark):
    df = spark.createDataFrame([("a", 0, 2, -5.0), ("b", 3, 1, 0.0)], "customer_id string, recency int, frequency long, monetary double")
    out = {r["customer_id"]: r for r in features.rfm_log_features(df).collect()}
    assert out["a"]["recency_log"] is None and out["a"]["monetary_log"] is None
    assert out["b"]["frequency_log"] == 0.0 and out["b"]["monetary_log"] is None


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.gamma(2.0, 3.0, 500), 2)
    df = frame(spark, values.tolist())
    h = features.feature_histogram(df, COLS).orderBy("bin").collect()
    q75, q25 = np.percentile(values, [75, 25])
    bins = min(int(np.ceil((values.max() - values.min()) / (2 * (q75 - q25) / len(values) ** (1 / 3)))), 50)
    counts, edges = np.histogram(values, bins=bins)
    assert [r["n"] for r in h] == counts.tolist()
    assert [r["lower"] for r in h] == pytest.approx(edges[:-1].tolist())
    area = sum(r["density"] * (r["upper"] - r["lower"]) for r in h)
    assert area == pytest.approx(1.0)


def test_histogram_constant_feature(spark):
    h = features.feature_histogram(frame(spark, [2.0, 2.0, 2.0]), COLS).collect()
    assert len(h) == 1 and h[0]["n"] == 3 and h[0]["density"] is None


def test_density_matches_direct_sum(spark):
    values = [1.0, 2.0, 2.0, 5.0, 9.5]
    d = features.feature_density(frame(spark, values), COLS, points=200).orderBy("point").collect()
    v = np.array(values)
    s = v.std(ddof=1)
    h = s * len(v) ** (-1 / 5)
    xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    want = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert [r["x"] for r in d] == pytest.approx(xs.tolist())
    assert [r["density"] for r in d] == pytest.approx(want.tolist())


def test_density_skips_zero_bandwidth(spark):
    assert features.feature_density(frame(spark, [3.0, 3.0]), COLS).count() == 0


def test_describe_quartiles_interpolate(spark):
    d = features.describe_features(frame(spark, [1.0, 2.0, 3.0, 4.0]), COLS).collect()[0]
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 3.25)
    assert d["std"] == pytest.approx(np.std([1, 2, 3, 4], ddof=1))


def test_histogram_and_density_on_tables(spark):
    where = data_dir("sf0.001")
    h = feature_jobs.feature_histogram(spark, where).collect()
    per = {}
    for r in h:
        per.setdefault(r["feature"], []).append(r)
    for rows in per.values():
        assert sum(r["n"] for r in rows) > 0
        if rows[0]["density"] is not None:
            assert sum(r["density"] * (r["upper"] - r["lower"]) for r in rows) == pytest.approx(1.0)
    assert feature_jobs.feature_density(spark, where).count() % 200 == 0


def test_clusters_are_a_fixed_point(spark):
    where = data_dir("sf0.01")
    std = feature_jobs._standardized(spark, where)
    centres = clustering.fit_centres(std)
    labelled = clustering.assign_clusters(std, centres).join(std, "customer_id")
    pts = labelled.where("cluster IS NOT NULL").toPandas()
    cols = list(features.FEATURES)
    assert sorted(pts["cluster"].unique().tolist()) == [0, 1, 2]
    for j, c in enumerate(centres):
        mean = pts[pts.cluster == j][cols].mean().to_numpy()
        assert mean == pytest.approx(np.array(c), abs=1e-6)
    monetary = [c[cols.index("monetary")] for c in centres]
    assert monetary == sorted(monetary)
    x = pts[cols].to_numpy()
    d = ((x[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == pts["cluster"].to_numpy()).all()
