"""A key holding a third of the rows: results stay exact and the work is spread over tasks."""

from __future__ import annotations

import datetime as dt
import os


from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.operators import cohorts, profiling, ranking, shop
from retentio.sources import layout
from retentio.sources.retail import valid_lines
from decimal import Decimal

from tests.builders import ACCOUNTS, ORDER_LINES, PURCHASES, REVIEWS, frame, retail

T0 = dt.datetime(2018, 1, 1, 0, 0)


def hot_orders(n=300):
    """Purchases where account 'hot' places a third of all orders."""
    rows = []
    for i in range(n):
        who = "hot" if i % 3 == 0 else f"c{i % 40}"
        rows.append((f"o{i:04d}", who, T0 + dt.timedelta(hours=7 * i), "delivered", None))
    return rows


def test_positions_spread_a_hot_value(spark):
    df = spark.createDataFrame([(f"k{i:04d}", 1 if i % 3 == 0 else i) for i in range(600)], "key string, v int")
    ranked = ranking.add_positions(df, ["v", "key"], partitions=6)
    sizes = [r[1] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 200
    assert sorted(r[0] for r in ranked.select(ranking.POS).collect()) == list(range(600))


def test_intervals_of_a_hot_person_are_exact(spark):
    orders = hot_orders()
    accounts = frame(spark, ACCOUNTS, [("hot", "H", None, None, None, T0)] + [(f"c{i}", f"P{i}", None, None, None, T0) for i in range(40)])
    purchases = frame(spark, PURCHASES, orders)
    got = shop.purchase_intervals(accounts, purchases).where("unique_id = 'H'").orderBy("purchase_date").collect()
    times = sorted(o[2] for o in orders if o[1] == "hot")
    assert [r["purchase_date"] for r in got] == times[:-1]
    assert [r["next_purchase"] for r in got] == times[1:]


def test_first_rows_of_a_hot_customer(spark):
    rows = [("HOT" if i % 3 == 0 else f"C{i % 7}", f"o{i}", f"{1 + i % 12}/{1 + i % 28}/2018 {i % 24}:{i % 60:02d}", "1.00", 1)
            for i in range(900)]
    lines = valid_lines(retail(spark, rows))
    got = profiling.first_values_per_key(lines, "customer_id", "purchase_time", 5).where("customer_id = 'HOT'")
    want = sorted(r["purchase_time"] for r in lines.where("customer_id = 'HOT'").collect())[:5]
    assert [r["purchase_time"] for r in got.orderBy("position").collect()] == want


def test_cohorts_with_a_hot_customer(spark):
    rows = [("HOT" if i % 3 == 0 else f"C{i % 50}", f"o{i}", f"{1 + i % 12}/5/2018 10:00", "2.00", 1) for i in range(600)]
    lines = valid_lines(retail(spark, rows))
    sizes = {r[0]: r[1] for r in cohorts.cohort_sizes(lines).collect()}
    assert sum(sizes.values()) == 51


def test_hot_state_is_written_by_several_tasks(spark, scratch):
    rows = [(f"a{i:04d}", f"u{i}", None, None, 1 if i % 3 == 0 else 2 + i % 5, T0, "Hot" if i % 3 == 0 else f"S{i % 5}")
            for i in range(600)]
    schema = T.StructType([*ACCOUNTS.fields, T.StructField("state", T.StringType())])
    df = spark.createDataFrame(rows, schema)
    folder = layout.write_partitioned(df, os.path.join(scratch, "hot_layout"), "state", "id", partitions=6)
    files = [f for f in os.listdir(os.path.join(folder.replace("file:", ""), "state=Hot")) if f.endswith(".parquet")]
    assert len(files) >= 2
    assert layout.lookup(spark, folder, schema, "state", "Hot").count() == 200



def test_scorecard_of_a_hot_person_matches_the_single_jobs(spark):
    # Made-up shop rows: person H owns a third of the orders over two accounts;
    # odd rows include a repeated purchase row, an order without lines, a line
    # without a price, reviews without a score and an account without orders.
    orders = hot_orders()
    orders.append(orders[3])
    orders.append(("o9999", "hot2", T0 + dt.timedelta(days=40), "shipped", None))
    orders.append(("o_nolines", "c1", T0 + dt.timedelta(days=50), "created", None))
    people = [("hot", "H"), ("hot2", "H"), ("idle", "Z")] + [(f"c{i}", f"P{i % 25}") for i in range(40)]
    accounts = frame(spark, ACCOUNTS, [(a, u, None, None, None, T0) for a, u in people])
    purchases = frame(spark, PURCHASES, orders)
    lines = []
    for i, o in enumerate(orders):
        if o[0] == "o_nolines":
            continue
        for j in range(1 + i % 3):
            price = None if (i, j) == (7, 0) else Decimal(f"{(i * 7 + j) % 50 + 1}.25")
            lines.append((i * 10 + j, o[0], j + 1, f"p{j}", f"s{i % 5}", price, 1 + j))
    order_lines = frame(spark, ORDER_LINES, lines)
    reviews = frame(spark, REVIEWS, [
        (f"r{i}", o[0], None if i % 17 == 0 else 1 + i % 5, None, None) for i, o in enumerate(orders) if i % 4 != 1
    ])
    since = T0 + dt.timedelta(days=30)

    got = shop.customer_scorecard(accounts, purchases, order_lines, reviews, since)
    segments = shop.rfm_segmentation(shop.rfm_window_metrics(accounts, purchases, order_lines, since))
    want = (
        shop.people(accounts)
        .join(shop.customer_revenue(accounts, purchases, order_lines), "unique_id", "left")
        .join(shop.customer_priority(accounts, purchases, order_lines), "unique_id", "left")
        .join(shop.customer_satisfaction(accounts, purchases, reviews), "unique_id", "left")
        .join(shop.order_info(accounts, purchases), "unique_id", "left")
        .join(segments.select("unique_id", "rfm_segment"), "unique_id", "left")
        .select(*got.columns)
    )
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in want.schema]
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
    rows = {r["unique_id"]: r for r in got.collect()}
    assert rows["Z"]["priority"] is not None and rows["Z"]["revenue"] is None
    for column in ("revenue", "rating", "satisfaction_level", "rfm_segment"):
        assert any(r[column] is not None for r in rows.values()), column
    assert rows["H"]["rfm_segment"] is not None
