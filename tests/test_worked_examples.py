"""The worked examples: ten transaction lines scored by both RFM forms, cohorts and intervals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from retentio.operators import cohorts, rfm, shop
from retentio.sources.retail import valid_lines
from tests.builders import retail, shop_from_lines


@pytest.fixture(scope="module")
def lines(spark):
    return valid_lines(retail(spark))


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_notebook_rfm(lines):
    m = by(rfm.rfm_metrics(lines), "customer_id")
    assert {k: (r["recency"], r["frequency"], r["monetary"]) for k, r in m.items()} == {
        "A": (1, 4, Decimal("200.00")), "B": (26, 3, Decimal("100.00")),
        "C": (2, 2, Decimal("60.00")), "D": (127, 1, Decimal("10.00")),
    }
    levels = by(rfm.rfm_levels(rfm.rfm_quartiles(rfm.rfm_metrics(lines))), "customer_id")
    assert {k: (r["rfm_segment"], r["rfm_score"], r["rfm_level"]) for k, r in levels.items()} == {
        "A": ("444", 12, "High"), "B": ("233", 8, "Medium"), "C": ("322", 7, "Medium"), "D": ("111", 3, "Low"),
    }


def test_sql_rfm_uses_calendar_days(spark):
    accounts, purchases, items = shop_from_lines(spark)
    metrics = shop.rfm_window_metrics(accounts, purchases, items, "2017-01-01")
    assert {k: r["recency"] for k, r in by(metrics, "unique_id").items()} == {"A": 1, "B": 26, "C": 3, "D": 127}
    seg = by(shop.rfm_segmentation(metrics), "unique_id")
    assert {k: r["rfm_segment"] for k, r in seg.items()} == {"A": "444", "B": "233", "C": "322", "D": "111"}


def test_day_offsets(lines):
    assert {k: r["cohort_days"] for k, r in by(cohorts.customer_day_offsets(lines), "customer_id").items()} == {
        "A": -51, "B": 2, "C": 0, "D": 0,
    }


def test_retention(lines):
    rows = {(r["cohort_month"], r["cohort_index"]): r for r in cohorts.cohort_retention(lines).collect()}
    d = dt.date
    assert {k: (r["cohort_size"], r["retention"]) for k, r in rows.items()} == {
        (d(2017, 12, 1), 1): (1, 1.0),
        (d(2018, 1, 1), 1): (2, 1.0), (d(2018, 1, 1), 2): (2, 0.5), (d(2018, 1, 1), 3): (2, 0.5),
        (d(2018, 1, 1), 4): (2, 0.5),
        (d(2018, 2, 1), 1): (1, 1.0), (d(2018, 2, 1), 3): (1, 1.0),
    }
    wide = by(cohorts.retention_matrix(lines, range(1, 5)), "cohort_month")
    assert [wide[d(2018, 2, 1)][f"m{i}"] for i in range(1, 5)] == [100.0, None, 100.0, None]


def test_monthly_counts_are_not_cohort_sizes(spark):
    accounts, purchases, _ = shop_from_lines(spark)
    counts = [r["purchases"] for r in shop.monthly_purchase_counts(accounts, purchases).collect()]
    assert counts == [1, 2, 2, 1, 2]


def test_intervals_and_priority(spark):
    accounts, purchases, items = shop_from_lines(spark)
    got = sorted((r["unique_id"], r["interval_months"]) for r in shop.purchase_intervals(accounts, purchases).collect())
    assert got == [("A", 1), ("A", 2), ("B", 2), ("C", 1)]
    pr = {k: r["priority"] for k, r in by(shop.customer_priority(accounts, purchases, items), "unique_id").items()}
    assert pr == {"A": "High Priority Customer", "B": "High Priority Customer",
                  "C": "Low Priority Customer", "D": "Low Priority Customer"}
