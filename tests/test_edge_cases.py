"""Edge cases: quantile buckets, tiles, gaps, labels, unknown keys, changes and parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio.functions.dates import parse_purchase_time
from retentio.functions.labels import rfm_level
from retentio.operators import changes, ranking, shop
from retentio.sources import retail as retail_source
from tests.builders import (
    ACCOUNTS, AUDIT_CHANGES, AUDIT_STATEMENTS, ORDER_LINES, PAYMENTS, PRODUCTS, PURCHASES, REVIEWS,
    SELLERS, SIGNUPS, frame, retail,
)

T0 = dt.datetime(2018, 1, 1, 10, 0)


def values(spark, xs, kind="int"):
    return spark.createDataFrame([(f"k{i:03d}", x) for i, x in enumerate(xs)], f"key string, v {kind}")


def buckets(spark, xs, check=True):
    df = values(spark, xs)
    edges = ranking.quantile_edges(df, "v")
    out = df.withColumn("b", ranking.bucket_by_edges(F.col("v"), edges, check)).orderBy("key")
    return [r["b"] for r in out.collect()]


def tiles(spark, xs, k=4):
    df = values(spark, xs)
    out = ranking.ntile(df, [F.col("v").asc_nulls_first(), F.col("key")], k, "t").orderBy("key")
    return [r["t"] for r in out.collect()]


def test_quantile_buckets_close_on_the_right(spark):
    assert buckets(spark, [1, 2, 3, 4, 5]) == [1, 1, 2, 3, 4]
    assert buckets(spark, [1, 2, 2, 3, 4, 5, 6, 7]) == [1, 1, 1, 2, 3, 3, 4, 4]


def test_quantile_buckets_duplicate_edges(spark):
    with pytest.raises(ValueError, match="unique"):
        buckets(spark, [1, 1, 1, 1, 2])
    assert buckets(spark, [1, 1, 1, 1, 2], check=False) == [1, 1, 1, 1, 4]


def test_quantile_edges_interpolate_exactly(spark):
    assert ranking.quantile_edges(values(spark, [1, 2, 3, 4]), "v") == [1, Decimal("1.75"), Decimal("2.5"), Decimal("3.25"), 4]


def test_tiles_cut_by_position(spark):
    assert tiles(spark, [1, 2, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 2, 3, 3, 4, 4]
    assert sorted(tiles(spark, list(range(10)))) == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    assert tiles(spark, [5, 9]) == [1, 2]


def test_tiles_match_window_ntile(spark):
    xs = [i % 7 for i in range(103)]
    df = values(spark, xs)
    from pyspark.sql import Window
    want = df.withColumn("t", F.ntile(5).over(Window.orderBy("v", "key"))).orderBy("key")
    assert tiles(spark, xs, 5) == [r["t"] for r in want.collect()]


def test_several_tiles_in_one_pass_match_window_ntile(spark):
    # Made-up rows: NULLs in every column, long runs of one repeated value
    # (a third of the rows), negative and decimal values.
    rows = []
    for i in range(151):
        a = None if i % 11 == 0 else (7 if i % 3 == 0 else i % 17 - 5)
        b = None if i % 13 == 0 else Decimal(i % 9) / 4
        rows.append((f"k{i:04d}", a, b))
    df = spark.createDataFrame(rows, "key string, a int, b decimal(10,2)")
    got = ranking.ntiles(df, "key", {"ta": ("a", True), "tb": ("b", False)}, 4)
    from pyspark.sql import Window
    want = df.select(
        "key",
        F.ntile(4).over(Window.orderBy(F.col("a").desc_nulls_last(), F.col("key"))).alias("ta"),
        F.ntile(4).over(Window.orderBy(F.col("b").asc_nulls_first(), F.col("key"))).alias("tb"),
    )
    assert sorted(got.select("key", "ta", "tb").collect()) == sorted(want.collect())
    assert got.select("key", "a", "b").schema == df.schema
    assert sorted(got.select("key", "a", "b").collect(), key=str) == sorted(df.collect(), key=str)


def test_weighted_positions_match_a_running_sum(spark):
    # Made-up weights, some zero and some NULL (counted as 0), over several
    # partitions, so each position adds the weight of earlier partitions.
    rows = [(f"k{i:04d}", i % 23, None if i % 31 == 0 else i % 5) for i in range(700)]
    df = spark.createDataFrame(rows, "key string, v int, w int")
    got = {r["key"]: (r[ranking.POS], r[ranking.TOTAL])
           for r in ranking.add_positions(df, ["v", "key"], weight="w", partitions=3).collect()}
    total, before, want = sum(r[2] or 0 for r in rows), 0, {}
    for key, _, w in sorted(rows, key=lambda r: (r[1], r[0])):
        want[key] = (before, total)
        before += w or 0
    assert got == want


def test_positions_survive_repartitioning(spark):
    df = values(spark, [i % 13 for i in range(200)])
    a = ranking.add_positions(df, ["v", "key"], partitions=1).select("key", "_pos")
    b = ranking.add_positions(df.repartition(7), ["v", "key"], partitions=5).select("key", "_pos")
    assert sorted(a.collect()) == sorted(b.collect())


def test_interval_months(spark):
    base = dt.datetime(2018, 1, 1, 12, 0)
    gaps = [0, 29, 30, 59, 60, 90]
    days, t = [], base
    for g in gaps:
        days.append(t)
        t = t + dt.timedelta(days=g)
    days.append(t)
    accounts = frame(spark, ACCOUNTS, [("a", "p", None, None, None, base)])
    purchases = frame(spark, PURCHASES, [(f"o{i}", "a", d, "delivered", None) for i, d in enumerate(days)])
    got = shop.purchase_intervals(accounts, purchases).orderBy("purchase_date").collect()
    assert [r["interval_months"] for r in got] == [1, 1, 1, 1, 2, 3]


def test_rfm_levels(spark):
    df = spark.createDataFrame([(5,), (6,), (9,), (10,)], "s int")
    assert [r[0] for r in df.select(rfm_level(F.col("s"))).collect()] == ["Low", "Medium", "Medium", "High"]


def test_satisfaction_integer_average(spark):
    accounts = frame(spark, ACCOUNTS, [(c, c, None, None, None, T0) for c in "abcd"])
    purchases = frame(spark, PURCHASES, [(f"o{c}", c, T0, "delivered", None) for c in "abcd"])
    scores = {"a": [5, 5], "b": [4, 5], "c": [3, 4], "d": [None]}
    reviews = frame(spark, REVIEWS, [(f"r{c}{i}", f"o{c}", s, None, T0) for c, ss in scores.items() for i, s in enumerate(ss)])
    got = {r["unique_id"]: (r["rating"], r["satisfaction_level"]) for r in shop.customer_satisfaction(accounts, purchases, reviews).collect()}
    assert got == {"a": (5, "Satisfied"), "b": (4, "Neutral"), "c": (3, "Unsatisfied"), "d": (None, "Unsatisfied")}
    only = shop.customer_satisfaction(accounts, purchases, reviews, "neutral ").collect()
    assert [r["unique_id"] for r in only] == ["b"]
    assert shop.customer_satisfaction(accounts, purchases, reviews, "Happy").count() == 0


def test_expensive_sellers_use_distinct_pairs(spark):
    sellers = frame(spark, SELLERS, [("X", 1), ("Y", 2), ("Z", 3)])
    products = frame(spark, PRODUCTS, [(p, "c", "s", 1) for p in ("p1", "p2", "p3")])
    rows = [(i, "o", i, "p1", "X", Decimal("10.00"), 1) for i in range(4)]
    rows += [(10, "o", 1, "p2", "Y", Decimal("20.00"), 1), (11, "o", 1, "p3", "Z", Decimal("30.00"), 1)]
    got = shop.expensive_sellers(sellers, frame(spark, ORDER_LINES, rows), products).collect()
    assert [r["seller_id"] for r in got] == ["Z"]


def test_unknown_keys(spark):
    purchases = frame(spark, PURCHASES, [("o1", "a", T0, "shipped", None)])
    keys = frame(spark, PAYMENTS, [("o1", 1, "card", 1, Decimal("1.00")), ("zz", 1, "card", 1, None), ("zz", 2, "card", 1, None)])
    got = {r["order_id"]: r["status"] for r in shop.order_status(keys, purchases).collect()}
    assert got == {"o1": "shipped", "zz": None}
    accounts = frame(spark, ACCOUNTS, [("a", "p", None, None, None, T0), ("b", "q", None, None, None, T0)])
    lines = frame(spark, ORDER_LINES, [(1, "o1", 1, "x", "s", Decimal("5.00"), 1)])
    pr = {r["unique_id"]: r["priority"] for r in shop.customer_priority(accounts, purchases, lines).collect()}
    assert pr == {"p": "Low Priority Customer", "q": "Low Priority Customer"}
    info = {r["unique_id"]: (r["order_id"], r["status"]) for r in shop.order_info(accounts, purchases).collect()}
    assert info == {"p": ("o1", "shipped"), "q": (None, None)}


def test_split_payment(spark):
    accounts = frame(spark, ACCOUNTS, [("a", "p", "F", 20, None, T0)])
    purchases = frame(spark, PURCHASES, [("o1", "a", T0, "delivered", None)])
    payments = frame(spark, PAYMENTS, [("o1", 1, "card", 1, Decimal("10.00")), ("o1", 2, "card", 1, Decimal("10.00"))])
    assert shop.customer_classes(accounts, purchases, payments).collect()[0]["purchase"] == Decimal("20.00")
    assert shop.customer_payments(accounts, purchases, payments).count() == 2


def test_add_customers(spark):
    accounts = frame(spark, ACCOUNTS, [("1", "u1", None, None, None, T0)])
    incoming = frame(spark, SIGNUPS, [(1, T0, "1", "u1", None, None, None), (2, T0, "2", "u2", "M", 131, 9),
                                     (3, T0, "2", "u3", None, None, None), (4, T0, None, "u4", None, None, None)])
    snap = changes.add_customers(accounts, incoming)
    assert sorted((r["id"], r["unique_id"]) for r in snap.collect()) == [("1", "u1"), ("2", "u2")]
    refused = {r["seq"]: r["reason"] for r in changes.rejected_customers(accounts, incoming).collect()}
    assert refused == {1: "Customer Already Exists", 3: "Customer Already Exists", 4: "Missing id"}
    assert changes.add_customers(snap, incoming).count() == snap.count()


def test_audit_actions(spark):
    statements = frame(spark, AUDIT_STATEMENTS, [(i, "u", T0, "t") for i in range(1, 5)])
    touched = frame(spark, AUDIT_CHANGES, [(1, "after", "k"), (2, "before", "k"), (3, "before", "k"), (3, "after", "k"),
                                           (3, "after", "k"), (9, "after", "k")])
    got = {r["statement_id"]: r["action"] for r in changes.audit_history(statements, touched).collect()}
    assert got == {1: "Insert", 2: "Delete", 3: "Update", 4: None}


def test_reprice_and_delete(spark):
    items = frame(spark, ORDER_LINES, [(100, "o", 1, "p", "s", Decimal("10.00"), 1), (101, "o", 2, "p", "s", None, 1),
                                       (102, "o", 3, "p", "s", Decimal("0.00"), 1)])
    priced = {r["order_details_id"]: r["price"] for r in changes.reprice_items(items).collect()}
    assert priced == {100: Decimal("12.0000"), 101: None, 102: Decimal("0.0000")}
    twice = changes.reprice_items(changes.reprice_items(items)).where("order_details_id = 100").collect()[0]["price"]
    assert twice == Decimal("14.4")
    left = changes.delete_items(items, F.col("order_details_id") % 100 == 0)
    assert sorted(r["order_details_id"] for r in left.collect()) == [101, 102]


def test_category_pivot_fills_zero(spark):
    products = frame(spark, PRODUCTS, [("p1", "A", "a1", 1), ("p2", "B", "b1", 1)])
    lines = frame(spark, ORDER_LINES, [(1, "o", 1, "p1", "s", Decimal("1.00"), 1)])
    row = shop.category_item_pivot(products, lines, ["A", "B", "C"]).collect()[0]
    assert (row["A"], row["B"], row["C"]) == (1, 0, 0)


def test_rollup_totals_add_up(spark):
    products = frame(spark, PRODUCTS, [("p1", "A", "a1", 1), ("p2", "A", None, 1), ("p3", None, "x", 1)])
    lines = frame(spark, ORDER_LINES, [(i, "o", 1, p, "s", None, 1) for i, p in enumerate(["p1", "p1", "p2", "p3"])])
    got = {(r["category"], r["subcategory"], r["level"]): r["items"] for r in shop.category_rollup(products, lines).collect()}
    assert got[(None, None, 3)] == 4 and got[("A", None, 1)] == 3 and got[("A", None, 0)] == 1
    assert got[(None, None, 1)] == 1 and got[(None, "x", 0)] == 1


def test_parse_purchase_time(spark):
    df = spark.createDataFrame([("3/7/2018 9:05",), ("03/07/2018 09:05",), ("2/30/2018 1:00",), ("13/1/2017 1:00",),
                                ("1/1/2018 24:00",), ("1/1/2018 1:5",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_purchase_time(F.col("s"))).collect()]
    assert got[:2] == [dt.datetime(2018, 3, 7, 9, 5)] * 2 and got[2:] == [None] * 6


def _purchase_time_by_hand(text):
    """The reading rule in plain Python: M/D/YYYY H:MM, real calendar times only."""
    import re
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", text or "")
    if not m:
        return None
    month, day, year, hour, minute = map(int, m.groups())
    try:
        return dt.datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def test_parse_purchase_time_matches_the_rule_by_hand(spark):
    import random
    rng = random.Random(7)
    pieces = ["0", "1", "2", "9", "12", "13", "29", "30", "31", "00", "007", "2016", "2017", "1900", "24", "59", "60", "5"]
    texts = []
    def field(low, high):
        n = rng.randint(low, high)
        return rng.choice([str(n), f"{n:02d}", rng.choice(pieces)])

    for _ in range(600):
        m, d, h = field(1, 12), field(1, 31), field(0, 23)
        y = rng.choice(["2016", "2017", "2018", rng.choice(pieces)])
        mi = rng.choice([f"{rng.randint(0, 59):02d}", rng.choice(pieces)])
        sep = rng.choice(["/", "/", "/", "-", " "])
        tail = rng.choice(["", "", "", " ", ":00", "x"])
        texts.append(f"{m}{sep}{d}/{y} {h}:{mi}{tail}")
    texts += [" 1/2/2017 3:04", "1/2/2017  3:04", "1/2/2017 3:04\n", "2/29/2016 0:00", "2/29/2017 0:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_purchase_time(F.col("s"))).collect()]
    assert got == [_purchase_time_by_hand(t) for t in texts]
    assert sum(g is not None for g in got) > 50


def test_strict_parse_fails_with_the_value(spark):
    raw = retail(spark, [("A", "o1", "2/30/2017 1:00", "1.00", 1), ("A", "o2", "3/7/2018 9:05", "1.00", 1)])
    with pytest.raises(ValueError, match="2/30/2017"):
        retail_source.parse_lines_strict(raw)
    good = retail(spark, [("A", "o2", "3/7/2018 9:05", "1.00", 1)])
    assert retail_source.parse_lines_strict(good).count() == 1


def test_customers_by_state_ignores_case_and_trailing_spaces(spark):
    from tests.builders import LOCATIONS

    locations = frame(spark, LOCATIONS, [(1, "01", "x", "São Paulo "), (2, "02", "y", "sao paulo"), (3, "03", "z", "RIO")])
    accounts = frame(spark, ACCOUNTS, [("a", "p", None, None, 1, T0), ("b", "q", None, None, 2, T0),
                                       ("c", "r", None, None, 3, T0), ("d", "s", None, None, None, T0),
                                       ("e", "t", None, None, 99, T0)])

    def got(state):
        return sorted(r["id"] for r in shop.customers_by_state(accounts, locations, state).collect())

    assert got("SÃO PAULO") == got("são paulo") == ["a"]
    assert got("Rio ") == ["c"]
    assert got("Nowhere") == []


def test_pivots_keep_case_variants_apart(spark):
    products = frame(spark, PRODUCTS, [("p1", "BEAUTY", "b2", 1), ("p2", "Beauty", "b1", 1), ("p3", "BEAUTY", "b1", 1)])
    lines = frame(spark, ORDER_LINES, [(1, "o", 1, "p1", "s", None, 1), (2, "o", 1, "p2", "s", None, 1),
                                       (3, "o", 1, "p3", "s", None, 1)])
    row = shop.category_item_pivot(products, lines, ["BEAUTY", "Beauty"]).collect()[0]
    assert tuple(row) == (2, 1)
    lists = [tuple(r) for r in shop.subcategory_lists(products, ["BEAUTY", "Beauty"]).orderBy("position").collect()]
    assert lists == [(1, "b1", "b1"), (2, "b2", None)]
