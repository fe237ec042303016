"""Views that follow their tables, kept models, CSV without loss, and reports on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from retentio.operators import changes, clustering, features, people, ranking, ranking_sql, rfm, trade
from retentio.plans import feature_jobs, shop_views
from retentio.plans import sql as refsql
from retentio.sources import layout, retail
from retentio.sources.schemas import ACCOUNTS, ORDER_LINES, PAYMENTS, PURCHASES, RETAIL_LINES, REVIEWS
from retentio.sources.tables import table_path
from tests.conftest import data_dir, duck
from tests.helpers import rows_of_duck, rows_of_spark, same_rows


@pytest.mark.parametrize("name", shop_views.VIEWS)
def test_views_return_what_the_jobs_return(spark, name):
    where = data_dir("odd")
    shop_views.publish(spark, {t: table_path(where, t) for t in shop_views.TABLES}, "2017-10-17")
    ok, why = same_rows(rows_of_spark(spark.table(name)), rows_of_duck(duck(where), refsql.load(name)), ordered=name == "monthly_purchase_counts")
    assert ok, why


@pytest.mark.parametrize("n", [0, 1, 2, 700])
def test_positions_as_sql_text(spark, n):
    rows = spark.createDataFrame([(i * 37 % 701, None if i % 3 == 0 else i % 2) for i in range(n)], "id int, v int").repartition(3)
    text = f"WITH t AS (SELECT * FROM {{t}}), {ranking_sql.bucketed('t', 'v, id', side=4)} SELECT id, pos, {ranking_sql.tile('pos', 'total', 4)} AS tile FROM ({ranking_sql.POSITIONS})"
    got = {r.id: (r.pos, r.tile) for r in spark.sql(text, t=rows).collect()}
    order = sorted(rows.collect(), key=lambda r: (r.v is not None, r.v or 0, r.id))
    assert got == {r.id: (i, next(t for t in range(1, 5) if i < sum(n // 4 + (u < n % 4) for u in range(t)))) for i, r in enumerate(order)}


def test_quantiles_per_group(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 10.0), (None, 5.0), ("b", None)]
    got = {r.k: (r.mid, r.high) for r in ranking.group_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"mid": 0.5, "high": 0.9}).collect()}
    assert got == {"a": (2.0, pytest.approx(8.4)), None: (5.0, 5.0)}


def test_csv_keeps_every_value(spark, scratch):
    texts = [None, "", " ", "  padded  ", 'say "hi"', '"', "a,b", "back\\slash", "\\", "line\nbreak", "cr\r\nlf", "tab\t", "É", "NULL", "#no comment", "'"]
    rows = [(f"o{i}", t, u, i, t, Decimal("1.50"), u, "X") for i, t in enumerate(texts) for u in texts]
    lines = spark.createDataFrame(rows, RETAIL_LINES)
    folder = f"{scratch}/csv-{uuid4().hex}"
    retail.write_transactions_csv(lines.select(*reversed(lines.columns)), folder)
    back = retail.read_transactions_csv(spark, folder)
    assert back.schema == lines.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, lines.collect()))


def test_empty_state_is_not_a_missing_one(spark, scratch):
    states = ["", None, "a", "∅", "∅x", "a "]
    df = spark.createDataFrame([(str(i), s) for i, s in enumerate(states)], "id string, state string")
    folder = layout.write_partitioned(df, f"{scratch}/states-{uuid4().hex}", "state", "id")
    back = layout.read_partitioned(spark, folder, df.schema, "state")
    assert {r.id: r.state for r in back.collect()} == {str(i): s for i, s in enumerate(states)}
    found = layout.lookup(spark, folder, df.schema, "state", "")
    assert [tuple(r) for r in found.collect()] == [("0", "")] and "PartitionFilters: [isnotnull(state" in found._jdf.queryExecution().toString()


def test_only_the_first_load_of_a_line_stays(spark):
    line = ("o", 1, "p", "s", Decimal("2.00"), None)
    rows = [(i, *line) for i in range(5, 500)] + [(1, "o", 2, "p", "s", Decimal("2.00"), None), (2, "o", 1, "p", "s", None, None)]
    kept = changes.without_reloads(spark.createDataFrame(rows, ORDER_LINES))
    assert sorted(r.order_details_id for r in kept.collect()) == [1, 2, 5]
    assert changes.without_reloads(kept).count() == 3


def test_a_kept_model_ignores_new_customers(spark, scratch):
    old = [(f"c{i}", float(i % 3 * 100 + i), 1.0 + i % 2, float(i % 3 * 50), 1.0, 2.0, 3.0) for i in range(60)]
    df = spark.createDataFrame(old, "customer_id string, " + ", ".join(f"{c} double" for c in features.FEATURES))
    model = clustering.fit_model(df)
    model.write.parquet(f"{scratch}/model")
    kept = spark.read.parquet(f"{scratch}/model")
    newcomer = spark.createDataFrame([("n", 1e9, 1.0, 0.0, 1.0, 2.0, 5.0), ("m", None, 1.0, 0.0, 1.0, 2.0, 3.0)], df.schema)
    alone = {r.customer_id: r for r in clustering.apply_model(newcomer, kept).collect()}
    together = {r.customer_id: r for r in clustering.apply_model(df.union(newcomer), kept).collect()}
    assert all(together[k] == r for k, r in alone.items())
    mean = sum(r[1] for r in old) / 60
    sd = (sum((r[1] - mean) ** 2 for r in old) / 60) ** 0.5
    assert together["c1"].recency == pytest.approx((old[1][1] - mean) / sd)
    assert alone["n"].monetary_log == 2.0 and alone["m"].cluster is None  # A constant feature is only centred.
    standard = {r.customer_id: r for r in features.standardize_features(newcomer, fit_on=df).collect()}
    assert standard["n"].recency == pytest.approx(alone["n"].recency)


def test_newcomers_are_labelled_by_the_nearest_centre(spark):
    rows = feature_jobs.label_new_customers(spark, data_dir("sf0.001")).collect()
    complete = [r for r in rows if r.cluster is not None]
    point = lambda r: [r[c] for c in features.FEATURES]
    centres = {}
    for k in range(3):
        members = [point(r) for r in complete if r.cluster == k and not r.is_new]
        centres[k] = [sum(x) / len(members) for x in zip(*members)]
    distance = lambda r, k: sum((a - b) ** 2 for a, b in zip(point(r), centres[k]))
    assert {r.is_new for r in rows} == {True, False}
    assert all(distance(r, r.cluster) <= min(distance(r, k) for k in centres) + 1e-6 for r in complete)


def _line(customer, order, when, price):
    return (order, "s", None, None, 1, when, Decimal(price), customer)


LINES = "order_id string, stock_code string, description string, country string, quantity int, purchase_time timestamp_ntz, unit_price decimal(18,2), customer_id string"


def test_later_lines_never_change_an_earlier_snapshot(spark):
    early = [_line(f"c{i}", f"o{i}{j}", dt.datetime(2017, 1 + i, 1), 5 + i) for i in range(8) for j in range(i + 1)]
    late = [_line(f"c{i}", f"p{i}", dt.datetime(2017, 12, 1 + i), 900 - 7 * i) for i in range(3, 11)]
    at = {"before": "2017-12-01", "after": "2018-12-01"}
    alone = rfm.rfm_metrics_at(spark.createDataFrame(early, LINES), at)["before"]
    together = rfm.rfm_metrics_at(spark.createDataFrame(early + late, LINES), at)
    assert sorted(alone.collect()) == sorted(together["before"].collect()) and together["after"].count() == 11
    same = [_line(f"c{i}", "o", dt.datetime(2017, 1, 1), 5) for i in range(8)]
    with pytest.raises(ValueError, match="unique"):
        rfm.rfm_level_migration(spark.createDataFrame(same, LINES), "2017-12-01", "2018-12-01")


def test_a_person_does_not_depend_on_the_rest_of_the_list(spark):
    day = dt.datetime(2018, 1, 1)
    accounts = spark.createDataFrame([(f"a{i}", f"p{i // 2}", None, None, None, day) for i in range(8)], ACCOUNTS)
    purchases = spark.createDataFrame([(f"o{i}", f"a{i % 6}", day + dt.timedelta(i), "sent", None) for i in range(12)], PURCHASES)
    lines = spark.createDataFrame([(i, f"o{i}", 1, "p", "s", Decimal(i), 1) for i in range(12)], ORDER_LINES)
    payments = spark.createDataFrame([("o0", 1, "card", 1, Decimal(5)), ("o0", 1, "card", 1, Decimal(5)), ("o6", 1, "card", 1, None)], PAYMENTS)
    reviews = spark.createDataFrame([("r", "o0", 4, None, day), ("r", "o1", 5, None, day), ("r", "o2", None, None, day)], REVIEWS)
    look = lambda *ids: {r.unique_id: r for r in people.people_lookup(
        spark.createDataFrame([(i,) for i in ids], "unique_id string"), accounts, purchases, lines, payments, reviews).collect()}
    some, one = look("p0", "p1", "p2", "p3", "nobody", "p0"), look("p0")
    assert one["p0"] == some["p0"] and len(some) == 5
    assert tuple(some["p0"]) == ("p0", "o7", "sent", "Low Priority Customer", 3, Decimal(10), 4.5, "Satisfied")
    assert tuple(some["p1"])[3:] == ("Low Priority Customer", 0, None, None, "Unsatisfied")
    assert some["p2"].priority == "High Priority Customer" and tuple(some["nobody"])[1:] == (None, None, "Low Priority Customer", 0, None, None, None)


def test_reviews_count_once_per_seller(spark):
    day = dt.datetime(2018, 1, 1)
    sellers = spark.createDataFrame([("s", 1), ("t", None), ("u", 2)], "seller_id string, location_id bigint")
    lines = spark.createDataFrame([(i, "o", i, "p", s, Decimal(1), 2) for i, s in enumerate("sstss")], ORDER_LINES)
    reviews = spark.createDataFrame([("r", "o", 4, None, day), ("r", "o", 5, None, day)], REVIEWS)
    got = {r.seller_id: tuple(r)[2:] for r in trade.seller_scorecard(sellers, lines, reviews).collect()}
    assert got == {"s": (1, 4, Decimal(8), 4.5, "Satisfied"), "t": (1, 1, Decimal(2), 4.5, "Satisfied"), "u": (0, 0, None, None, None)}
