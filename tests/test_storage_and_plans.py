"""Versioned storage, partition pruning, the column selector, approximate bounds and plan shapes."""

from __future__ import annotations


import math
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F
from retentio.plans import change_jobs, retail_jobs, shop_jobs
from retentio.sources import catalog, layout, shop_load, store
from retentio.sources.retail import valid_lines
from retentio.sources.tables import read_table
from tests.conftest import data_dir


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_never_delete(spark, scratch):
    root = os.path.join(scratch, "versions")
    first = store.store(spark.range(3), root)
    second = store.store(spark.range(5), root)
    assert first.count() == 3 and second.count() == 5
    assert store.read_latest(spark, root).count() == 5
    assert len([n for n in os.listdir(root) if n.startswith("v=")]) == 2


def test_batch_commit_is_idempotent(spark, scratch):
    root = os.path.join(scratch, "batches")
    assert store.commit_batch(spark.range(2), root, 7) is True
    assert store.commit_batch(spark.range(9), root, 7) is False
    assert store.read_batches(spark, root, spark.range(1).schema).count() == 2


def test_committed_batches_within_bounds(spark, scratch):
    root = os.path.join(scratch, "bounded_batches")
    for key in (0, 1, 2):
        assert store.commit_batch(spark.range(key + 1), root, key)
    # An attempt folder without a commit marker stands for a write that died midway.
    spark.range(9).write.parquet(f"{root}/batch={3:020d}/a=unfinished")
    os.remove(os.path.join(root, f"batch={3:020d}", "a=unfinished", "_SUCCESS"))
    assert [k for k, _ in store.committed_batches(spark, root)] == [0, 1, 2]
    assert [k for k, _ in store.committed_batches(spark, root, after=0)] == [1, 2]
    assert [k for k, _ in store.committed_batches(spark, root, below=2)] == [0, 1]
    assert [k for k, _ in store.committed_batches(spark, root, after=0, below=2)] == [1]
    assert store.read_batches(spark, root, spark.range(0).schema, below=2).count() == 3


def test_state_layout_prunes(spark):
    where = data_dir("sf0.001")
    stored = shop_jobs.accounts_by_state_layout(spark, where)
    state = stored.where("state IS NOT NULL").select("state").first()["state"]
    folder = stored.inputFiles()[0].split("/state=")[0]
    one = layout.lookup(spark, folder, shop_jobs.ACCOUNTS_WITH_STATE, "state", state)
    plan = executed(one)
    assert "PartitionFilters: [isnotnull(state" in plan and state in plan
    assert len(one.collect()) == stored.where(F.col("state") == state).count()
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    files_read = scan.metrics().get("numFiles").get().value()
    local = unquote(folder.replace("file://", "")) + f"/state={state}"
    in_state = [f for f in os.listdir(local) if f.endswith(".parquet")]
    assert files_read == len(in_state)


def test_select_columns_accepts_identifiers_only(spark):
    df = spark.createDataFrame([(1, "a")], "order_id int, status string")
    tables = {"purchases": df}
    assert catalog.select_columns(tables, "purchases", ["STATUS", "order_id"]).columns == ["status", "order_id"]
    assert catalog.select_columns(tables, "purchases", "*").columns == ["order_id", "status"]
    # Made-up hostile input for the test.
    for bad_table, bad_cols in [("purchases; drop", "*"), ("purchases", ["status from x"]), ("nope", "*"),
                                ("purchases", ["missing"])]:
        with pytest.raises(ValueError):
            catalog.select_columns(tables, bad_table, bad_cols)


def test_monthly_people_estimate(spark):
    where = data_dir("sf0.01")
    est = {r[0]: r[1] for r in shop_jobs.monthly_active_people_approx(spark, where).collect()}
    a, p = read_table(spark, where, "accounts"), read_table(spark, where, "purchases")
    exact = {
        r[0]: r[1]
        for r in a.join(p, a.id == p.customer_id)
        .groupBy(F.trunc(F.col("purchase_date").cast("date"), "month"))
        .agg(F.countDistinct("unique_id"))
        .collect()
    }
    assert exact.keys() == est.keys()
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in exact.items())


def test_no_python_in_relational_jobs(spark):
    where = data_dir("sf0.001")
    for job in (shop_jobs.customer_scorecard, shop_jobs.purchase_intervals, retail_jobs.rfm_quartiles,
                retail_jobs.cohort_index_lines, change_jobs.rejected_customers):
        plan = executed(job(spark, where))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_cutoff_is_pushed_to_the_scan(spark):
    plan = executed(shop_jobs.rfm_window_metrics(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(purchase_date,2017-10-17T00:00)" in plan


def test_order_lines_reduced_before_account_join(spark):
    plan = shop_jobs.customer_revenue(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # The order-lines aggregate sits below the joins with purchases and accounts.
    assert plan.rfind("Aggregate [order_id") > plan.find("Join Inner")


def test_shop_load_counts_add_up(spark):
    rows = change_jobs.shop_tables_load(spark, data_dir("odd")).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["rows_in"] == r["rows_loaded"] + r["rows_rejected"]


def test_shop_load_does_not_shuffle_rows_for_a_few_repeated_keys(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 1_999_990).alias("id"), F.lit("text").alias("value"))
    loaded, rejected = shop_load.split_by_key(rows, "id")
    assert loaded.count() == 1_999_980 and rejected.count() == 20
    for part in (loaded, rejected):
        assert "BroadcastHashJoin" in executed(part) and "SortMergeJoin" not in executed(part)


def test_parse_strict_on_given_tables(spark):
    with pytest.raises(ValueError, match="purchase_date"):
        retail_jobs.parse_purchase_dates_strict(spark, data_dir("sf0.01"))
    clean = data_dir("sf0.001")
    assert retail_jobs.parse_purchase_dates_strict(spark, clean).count() == read_table(spark, clean, "retail_lines").count()


def test_ingest_counts_and_rerun(spark):
    where = data_dir("odd")
    first = retail_jobs.retail_lines_ingest(spark, where).count()
    second = retail_jobs.retail_lines_ingest(spark, where).count()
    raw = read_table(spark, where, "retail_lines").count()
    assert first == second < raw
    assert not math.isnan(first)

