"""Stream jobs over files the test writes, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retentio import streaming
from retentio.streaming import aggregates, audit, read_sink, retail_ingest, signups
from retentio.sources.schemas import RETAIL_PARSED
from tests.builders import ACCOUNTS, AUDIT_CHANGES, AUDIT_STATEMENTS, ORDER_LINES, PURCHASES, REVIEWS, SIGNUPS, frame, retail

T0 = dt.datetime(2018, 5, 1, 8, 0)


def land(df, folder):
    df.write.mode("append").parquet(folder)


def test_retail_ingest_restarts_without_loss(spark, scratch):
    root = os.path.join(scratch, "s_retail")
    rows = [("A", "o1", "1/2/2018 3:04", "1.00", 1), ("B", "o2", "2/30/2018 1:00", "2.00", 1)]
    more = [("A", "o1", "1/2/2018 3:04", "1.00", 1), ("C", "o3", "", "3.00", 1)]
    for batch in (rows, more):
        land(retail(spark, batch), f"{root}/in")
        retail_ingest.run_available(spark, f"{root}/in", f"{root}/ok", f"{root}/bad", f"{root}/ck")
    retail_ingest.run_available(spark, f"{root}/in", f"{root}/ok", f"{root}/bad", f"{root}/ck")
    assert read_sink(spark, f"{root}/ok", RETAIL_PARSED).count() == 2
    bad = spark.read.parquet(f"{root}/bad").collect()
    assert sorted(r["reason"] for r in bad) == ["empty purchase_date", "impossible purchase_date"]


def test_signup_merge_and_welcome(spark, scratch):
    root = os.path.join(scratch, "s_signup")
    accounts = frame(spark, ACCOUNTS, [("1", "u1", None, None, None, T0)])
    batches = [
        [(1, T0, "1", "u1", None, None, None), (2, T0, "2", "u2", None, None, None)],
        [(3, T0, "2", "u2b", None, None, None), (4, T0, None, "u4", None, None, None), (5, T0, "5", "u5", "F", 0, 7)],
    ]
    for b in batches:
        land(frame(spark, SIGNUPS, b), f"{root}/in")
        signups.run_merge(spark, accounts, f"{root}/in", f"{root}/merge", f"{root}/ck_m")
        signups.run_welcome(spark, accounts, f"{root}/in", f"{root}/hello", f"{root}/ck_w")
    merged = sorted(r["id"] for r in signups.merged_accounts(spark, accounts, f"{root}/merge").collect())
    assert merged == ["1", "2", "5"]
    refused = {r["seq"]: r["reason"] for r in signups.refused_requests(spark, f"{root}/merge").collect()}
    assert refused == {1: "Customer Already Exists", 3: "Customer Already Exists", 4: "Missing id"}
    greeted = sorted(r["id"] for r in signups.greetings(spark, f"{root}/hello").collect())
    assert greeted == ["2", "5"]


def test_welcome_replay_from_a_lost_checkpoint_greets_nobody_twice(spark, scratch):
    root = os.path.join(scratch, "s_welcome_replay")
    accounts = frame(spark, ACCOUNTS, [("1", "u1", None, None, None, T0)])
    batches = [
        [(1, T0, "1", "u1", None, None, None), (2, T0, "2", "u2", None, None, None), (3, T0, "2", "u2", None, None, None)],
        [(4, T0, "2", "u2b", None, None, None), (5, T0, None, "u5", None, None, None), (6, T0, "6", "u6", None, None, None)],
    ]
    for b in batches:
        land(frame(spark, SIGNUPS, b), f"{root}/in")
        signups.run_welcome(spark, accounts, f"{root}/in", f"{root}/hello", f"{root}/ck")
    # A new checkpoint reads every landed file again.
    signups.run_welcome(spark, accounts, f"{root}/in", f"{root}/hello", f"{root}/ck_lost")
    greeted = sorted((r["id"], r["message"]) for r in signups.greetings(spark, f"{root}/hello").collect())
    assert greeted == [("2", "Welcome"), ("6", "Welcome")]


def test_audit_stream_once_per_statement(spark, scratch):
    root = os.path.join(scratch, "s_audit")
    for ids in ([1, 2], [3]):
        land(frame(spark, AUDIT_STATEMENTS, [(i, "Etl_Bot", T0, "order_lines") for i in ids]), f"{root}/st")
        land(frame(spark, AUDIT_CHANGES, [(i, "after", f"k{i}") for i in ids if i != 2]), f"{root}/ch")
        audit.run_available(spark, f"{root}/st", f"{root}/ch", f"{root}/out", f"{root}/ck")
    audit.run_available(spark, f"{root}/st", f"{root}/ch", f"{root}/out", f"{root}/ck")
    got = {r["statement_id"]: r["action"] for r in audit.history(spark, f"{root}/out").collect()}
    assert got == {1: "Insert", 2: None, 3: "Insert"}


def test_revenue_and_monthly_counts_streams(spark, scratch):
    root = os.path.join(scratch, "s_agg")
    accounts = frame(spark, ACCOUNTS, [("a1", "p", None, None, None, T0), ("a2", "p", None, None, None, T0)])
    orders = [("o1", "a1", T0, "delivered", None), ("o2", "a2", T0 + dt.timedelta(days=40), "delivered", None),
              ("o3", "a2", T0, "delivered", None)]
    purchases = frame(spark, PURCHASES, orders)
    for b in ([orders[1]], [orders[0], orders[2]]):
        land(frame(spark, PURCHASES, b), f"{root}/orders")
        aggregates.run_query(aggregates.start_monthly_counts(spark, accounts, f"{root}/orders", f"{root}/m", f"{root}/ck_m"))
    counts = {r["purchase_month"]: r["purchases"] for r in aggregates.monthly_counts(spark, f"{root}/m").collect()}
    assert counts == {dt.date(2018, 5, 1): 1, dt.date(2018, 6, 1): 1}
    lines = [(1, "o1", 1, "x", "s", Decimal("2.00"), 3), (2, "o2", 1, "x", "s", Decimal("1.50"), 2), (3, "o9", 1, "x", "s", Decimal("9.00"), 1)]
    for b in ([lines[0]], [lines[1], lines[2]]):
        land(frame(spark, ORDER_LINES, b), f"{root}/lines")
        aggregates.run_query(aggregates.start_revenue(spark, accounts, purchases, f"{root}/lines", f"{root}/r", f"{root}/ck_r"))
    rev = {r["unique_id"]: r["revenue"] for r in aggregates.revenue(spark, f"{root}/r").collect()}
    assert rev == {"p": Decimal("9.00")}


def test_a_lost_checkpoint_loses_and_repeats_nothing(spark, scratch):
    root = os.path.join(scratch, "s_recovery")
    accounts = frame(spark, ACCOUNTS, [("1", "u1", None, None, None, T0)])
    request = lambda seq, i: (seq, T0, i, f"u{seq}", None, None, None)
    batches = [[request(1, "1"), request(2, "2"), request(3, "2"), request(4, None)], [request(5, "5"), request(6, "2"), request(7, "5")]]
    for number, rows in enumerate(batches):
        land(frame(spark, SIGNUPS, rows), f"{root}/in")
        land(frame(spark, AUDIT_STATEMENTS, [(number, "Etl_Bot", T0, "order_lines")]), f"{root}/st")
        land(frame(spark, AUDIT_CHANGES, [(number, "after", "k")]), f"{root}/ch")
        signups.run_merge(spark, accounts, f"{root}/in", f"{root}/merge", f"{root}/ck_m{number}")
        signups.run_welcome(spark, accounts, f"{root}/in", f"{root}/hello", f"{root}/ck_w{number}")
        audit.run_available(spark, f"{root}/st", f"{root}/ch", f"{root}/out", f"{root}/ck_a{number}")
    assert sorted((r.id, r.unique_id) for r in signups.merged_accounts(spark, accounts, f"{root}/merge").collect()) == [("1", "u1"), ("2", "u2"), ("5", "u5")]
    assert sorted(r.seq for r in signups.refused_requests(spark, f"{root}/merge").collect()) == [1, 3, 4, 6, 7]
    assert sorted(r.id for r in signups.greetings(spark, f"{root}/hello").collect()) == ["2", "5"]
    assert sorted(r.statement_id for r in audit.history(spark, f"{root}/out").collect()) == [0, 1]


def test_sums_refuse_another_checkpoint(spark, scratch):
    root = os.path.join(scratch, "s_refuse")
    accounts = frame(spark, ACCOUNTS, [("a", "p", None, None, None, T0)])
    purchases = frame(spark, PURCHASES, [("o", "a", T0, "delivered", None)])
    land(purchases, f"{root}/orders")
    land(frame(spark, ORDER_LINES, [(1, "o", 1, "x", "s", Decimal("2.00"), 3)]), f"{root}/lines")
    land(frame(spark, REVIEWS, [("r", "o", 4, None, T0), ("r", "o", 5, None, T0)]), f"{root}/reviews")
    land(retail(spark), f"{root}/retail")

    def start_all(ck):
        yield lambda: aggregates.run_query(aggregates.start_monthly_counts(spark, accounts, f"{root}/orders", f"{root}/m", f"{ck}_m"))
        yield lambda: aggregates.run_query(aggregates.start_revenue(spark, accounts, purchases, f"{root}/lines", f"{root}/r", f"{ck}_r"))
        yield lambda: aggregates.run_query(aggregates.start_satisfaction(spark, accounts, purchases, f"{root}/reviews", f"{root}/s", f"{ck}_s"))
        yield lambda: retail_ingest.run_available(spark, f"{root}/retail", f"{root}/ok", f"{root}/bad", f"{ck}_i")

    for job in [*start_all(f"{root}/ck"), *start_all(f"{root}/ck")]:
        job()
    for job in start_all(f"{root}/new"):
        with pytest.raises(ValueError, match="already has results"):
            job()
    assert [tuple(r) for r in aggregates.satisfaction(spark, f"{root}/s").collect()] == [("p", 4, "Neutral")]
    assert aggregates.revenue(spark, f"{root}/r").first().revenue == Decimal("6.00")


def test_a_folded_log_reads_the_same(spark, scratch):
    root, schema = os.path.join(scratch, "log"), "k string, v long"
    total = lambda log: log.groupBy("k").agg(F.sum("v").alias("v"))
    want = Counter()
    for key in range(7):
        rows = [("a", key), (f"b{key % 2}", 1)]
        want.update(dict(rows))
        batch = spark.createDataFrame(rows, schema)
        streaming.append(batch, root, key, total, fold_after=3)
        streaming.append(batch, root, key, total, fold_after=3)
        log = streaming.read_log(spark, root, batch.schema)
        assert {r.k: r.v for r in total(log).collect()} == {k: v for k, v in want.items()}
    assert not any("/batch=00000000000000000001" in f for f in log.inputFiles())
    assert total(streaming.read_log(spark, root, batch.schema, below=2)).where("k = 'a'").first().v == 1
