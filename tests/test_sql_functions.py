"""The SQL-callable lookups agree with the DataFrame operators; the CSV reader keeps types."""

from __future__ import annotations

import os

from retentio.operators import shop
from retentio.sources import retail, sql_functions
from retentio.sources.tables import read_table
from tests.builders import retail as retail_frame
from tests.conftest import data_dir

TABLES = ("accounts", "purchases", "order_lines", "payments", "reviews")


def test_sql_functions_match_operators(spark):
    where = data_dir("sf0.001")
    t = {n: read_table(spark, where, n) for n in TABLES}
    sql_functions.register_tables(t)
    sql_functions.register_functions(spark)
    status = spark.sql("SELECT order_id, order_status(order_id) AS status FROM (SELECT DISTINCT order_id FROM payments)")
    assert sorted(status.collect()) == sorted(shop.order_status(t["payments"], t["purchases"]).collect())
    want = shop.customer_priority(t["accounts"], t["purchases"], t["order_lines"])
    got = spark.sql("SELECT unique_id, customer_category(unique_id) AS priority FROM (SELECT DISTINCT unique_id FROM accounts)")
    assert sorted(got.collect()) == sorted(want.collect())
    p = t["accounts"].select("unique_id").first()[0]
    got = spark.sql("SELECT * FROM customer_payments(?)", args=[p]).count()
    assert got == shop.customer_payments(t["accounts"], t["purchases"], t["payments"]).where(f"unique_id = '{p}'").count()
    sat = spark.sql("SELECT * FROM customer_satisfaction('neutral')").collect()
    assert sorted(sat) == sorted(shop.customer_satisfaction(t["accounts"], t["purchases"], t["reviews"], "Neutral").collect())


def test_csv_reader_round_trip(spark, scratch):
    path = os.path.join(scratch, "lines_csv")
    df = retail_frame(spark)
    df.write.option("header", True).csv(path)
    back = retail.read_transactions_csv(spark, path)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
