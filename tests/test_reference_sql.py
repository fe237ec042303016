"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from retentio.plans import sql as refsql
from tests.conftest import data_dir, duck
from tests.helpers import rows_of_duck, rows_of_spark, same_rows

MODULES = ["retentio.plans.retail_jobs", "retentio.plans.shop_jobs", "retentio.plans.change_jobs",
           "retentio.plans.feature_jobs"]


#: Jobs whose result is a sorted list.
SORTED = {"customer_classes_report", "monthly_purchase_counts", "first_rows"}


def job(name):
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", refsql.available())
def test_matches_reference_sql(spark, name, folder):
    where = data_dir(folder)
    got = rows_of_spark(job(name)(spark, where))
    want = rows_of_duck(duck(where), refsql.load(name))
    ok, why = same_rows(got, want, ordered=name in SORTED)
    assert ok, f"{name} on {folder}: {why}"
