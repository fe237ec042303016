"""Small input tables built inside the tests, in the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retentio.sources.schemas import (
    ACCOUNTS, AUDIT_CHANGES, AUDIT_STATEMENTS, LOCATIONS, ORDER_LINES, PAYMENTS, PRODUCTS, PURCHASES,
    RETAIL_LINES, REVIEWS, SELLERS, SIGNUPS,
)

# The ten transaction lines of the worked example: customers A to D.
EXAMPLE_LINES = [
    ("A", "o1", "1/31/2018 23:00", "10.00", 1),
    ("A", "o1", "1/31/2018 23:00", "20.00", 2),
    ("A", "o2", "2/1/2018 1:00", "30.00", 1),
    ("A", "o3", "4/10/2018 12:00", "40.00", 3),
    ("B", "o4", "1/15/2018 9:00", "50.00", 1),
    ("B", "o5", "3/16/2018 9:00", "10.00", 2),
    ("B", "o5", "3/16/2018 9:00", "30.00", 1),
    ("C", "o6", "2/8/2018 8:00", "20.00", 1),
    ("C", "o7", "4/8/2018 18:00", "20.00", 2),
    ("D", "o8", "12/05/2017 10:00", "5.00", 2),
]


def retail(spark, rows=EXAMPLE_LINES):
    data = [(o, "S1", "item", q, d, Decimal(p), c, "X") for c, o, d, p, q in rows]
    return spark.createDataFrame(data, RETAIL_LINES)


def parse_time(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%m/%d/%Y %H:%M")


def shop_from_lines(spark, rows=EXAMPLE_LINES):
    """Accounts, purchases and order lines with one account per person for the example lines."""
    customers = sorted({r[0] for r in rows})
    accounts = spark.createDataFrame(
        [(c, c, "F", 30, 1, dt.datetime(2017, 1, 1)) for c in customers], ACCOUNTS
    )
    orders = {}
    for c, o, d, _, _ in rows:
        orders[o] = (o, c, parse_time(d), "delivered", None)
    purchases = spark.createDataFrame(list(orders.values()), PURCHASES)
    lines = spark.createDataFrame(
        [(i, o, i, "p", "s", Decimal(p), q) for i, (c, o, d, p, q) in enumerate(rows)], ORDER_LINES
    )
    return accounts, purchases, lines


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


__all__ = [
    "ACCOUNTS", "AUDIT_CHANGES", "AUDIT_STATEMENTS", "LOCATIONS", "ORDER_LINES", "PAYMENTS", "PRODUCTS",
    "PURCHASES", "REVIEWS", "SELLERS", "SIGNUPS", "retail", "shop_from_lines", "frame", "parse_time",
]
