"""Cases that must not lose rows, periods or precision; all rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.functions.dates import parse_purchase_time
from retentio.operators import features, ranking, rfm, shop
from retentio.plans import change_jobs, retail_jobs, shop_jobs
from retentio.session import job_dir
from retentio.sources import retail, store
from retentio.sources.schemas import RETAIL_LINES
from retentio.sources.tables import Shop
from tests.builders import retail as retail_lines
from tests.conftest import data_dir


def test_close_spends_fall_into_different_quartiles(spark):
    rows = [(f"c{i}", Decimal("1.00") + Decimal(i) / 100, 1) for i in range(4)]
    lines = spark.createDataFrame(rows, "customer_id string, unit_price decimal(18,2), quantity int")
    got = {r.customer_id: r.spend_quartile for r in rfm.spend_quartiles(lines).collect()}
    assert got == {"c0": 1, "c1": 2, "c2": 3, "c3": 4}


def test_tiles_keep_small_values(spark):
    df = spark.createDataFrame([(i, (5 - i) / 1000) for i in range(1, 5)], "k int, v double")
    got = {r.k: (r.v, r.t) for r in ranking.ntiles(df, "k", {"t": ("v", False)}, 4).collect()}
    assert got == {i: ((5 - i) / 1000, 5 - i) for i in range(1, 5)}


def test_a_feature_without_values_is_described(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    assert {r.feature: r.n for r in features.describe_features(df, ["a", "b"]).collect()} == {"a": 2, "b": 0}


def test_year_zero_is_no_time(spark):
    df = spark.createDataFrame([("1/2/0000 3:04",), ("1/2/0001 3:04",)], "t string")
    assert [r[0] for r in df.select(parse_purchase_time(F.col("t")).isNull()).collect()] == [True, False]


def test_a_missing_csv_column_is_named(spark, scratch):
    lines = spark.read.schema(RETAIL_LINES).parquet(data_dir("sf0.001") + "/retail_lines.parquet")
    retail.write_transactions_csv(lines.drop("country"), f"{scratch}/short")
    with pytest.raises(ValueError, match="country"):
        retail.read_transactions_csv(spark, f"{scratch}/short")


def test_every_category_has_a_column(spark):
    folder = data_dir("sf0.001")
    s = Shop(spark, folder)
    row = shop_jobs.category_item_pivot(spark, folder).first()
    sold = s.order_lines.join(s.products.where("category is not null"), "product_id").count()
    assert sum(row) == sold and len({c.lower() for c in row.asDict()}) == len(row)


def test_changed_data_is_a_new_statement(spark, scratch):
    folder = f"{scratch}/orders.parquet"
    spark.range(3).write.parquet(folder)
    first = change_jobs.statement_id("job", spark.read.parquet(folder))
    assert first == change_jobs.statement_id("job", spark.read.parquet(folder)) != change_jobs.statement_id("other", spark.read.parquet(folder))
    spark.range(3).write.mode("append").parquet(folder)
    assert change_jobs.statement_id("job", spark.read.parquet(folder)) != first
    assert store.file_versions(spark, []) == []


def test_a_repeated_insert_is_logged_once(spark):
    folder = data_dir("odd")
    before = len(store.committed_batches(spark, change_jobs.history_root(spark)))
    first = change_jobs.add_customers(spark, folder)
    logged = store.committed_batches(spark, change_jobs.history_root(spark))
    again = change_jobs.add_customers(spark, folder)
    assert store.committed_batches(spark, change_jobs.history_root(spark)) == logged and len(logged) <= before + 1
    assert first.count() == again.count()
    entry = {r.statement_id: r.action for r in spark.read.parquet(*[f for _, f in logged]).collect()}
    assert entry[change_jobs.statement_id("add_customers", *change_jobs._accounts_and_signups(spark, folder))] == "Insert"


def test_accounts_of_a_state_whatever_its_spelling(spark):
    s = Shop(spark, data_dir("sf0.01"))
    found = shop_jobs.customers_by_state(spark, data_dir("sf0.01"))
    shouted = shop.customers_by_state(s.accounts, s.locations, "ÁGUAS CLARAS DO SUL  ")
    assert found.count() == shouted.count() > 0 and found.exceptAll(shouted).isEmpty()
    assert shop.customers_by_state(s.accounts, s.locations, "Aguas Claras do Sul").isEmpty()


def test_the_stored_matrix_has_every_period(spark, scratch):
    months = [f"{1 + i % 12}/1/{2015 + i // 12} 10:00" for i in (0, 1, 26, 30)]
    retail_lines(spark, [("A", f"o{i}", when, "1.00", 1) for i, when in enumerate(months)]).write.parquet(f"{scratch}/long/retail_lines.parquet")
    cells = retail_jobs.notebook_cohort_retention(spark, f"{scratch}/long")
    assert sorted(r.cohort_index for r in cells.collect()) == [1, 2, 27, 31]
    matrix = store.read_latest(spark, job_dir(spark, "retention_matrix"))
    assert matrix.columns == ["cohort_month", *[f"m{i}" for i in range(1, 32)]]
    row = matrix.first()
    assert (row.m27, row.m31, row.m30) == (100.0, 100.0, None)
