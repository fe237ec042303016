"""Declared schemas of the input tables.

Reading with a declared schema (never inference) keeps types stable from one
file to the next and makes a wrong file fail at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(("location_id", L), ("zip_prefix", S), ("city", S), ("state", S))
ACCOUNTS = _schema(
    ("id", S), ("unique_id", S), ("gender", S), ("age", I), ("location_id", L), ("created_at", TS)
)
PRODUCTS = _schema(("product_id", S), ("category", S), ("subcategory", S), ("weight_g", I))
SELLERS = _schema(("seller_id", S), ("location_id", L))
PURCHASES = _schema(
    ("order_id", S), ("customer_id", S), ("purchase_date", TS), ("status", S), ("delivered_at", TS)
)
ORDER_LINES = _schema(
    ("order_details_id", L), ("order_id", S), ("order_item_id", I), ("product_id", S),
    ("seller_id", S), ("price", MONEY), ("items_no", I),
)
PAYMENTS = _schema(
    ("order_id", S), ("payment_seq", I), ("payment_type", S), ("installments", I),
    ("payment_value", MONEY),
)
REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment", S), ("created_at", TS)
)
RETAIL_LINES = _schema(
    ("order_id", S), ("stock_code", S), ("description", S), ("quantity", I),
    ("purchase_date", S), ("unit_price", MONEY), ("customer_id", S), ("country", S),
)
SIGNUPS = _schema(
    ("seq", L), ("signed_at", TS), ("id", S), ("unique_id", S), ("gender", S), ("age", I),
    ("location_id", L),
)
AUDIT_STATEMENTS = _schema(
    ("statement_id", L), ("login_user", S), ("issued_at", TS), ("target_table", S)
)
AUDIT_CHANGES = _schema(("statement_id", L), ("side", S), ("row_key", S))

TABLES: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "purchases": PURCHASES,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "retail_lines": RETAIL_LINES,
    "signups": SIGNUPS,
    "audit_statements": AUDIT_STATEMENTS,
    "audit_changes": AUDIT_CHANGES,
}

# Key column of each keyed shop table; payments and reviews have none.
SHOP_KEYS: dict[str, str | None] = {
    "locations": "location_id",
    "accounts": "id",
    "products": "product_id",
    "sellers": "seller_id",
    "purchases": "order_id",
    "order_lines": "order_details_id",
    "payments": None,
    "reviews": None,
}

# Parsed retail line: purchase_date text replaced by purchase_time.
RETAIL_PARSED = _schema(
    ("order_id", S), ("stock_code", S), ("description", S), ("quantity", I),
    ("purchase_time", TS), ("unit_price", MONEY), ("customer_id", S), ("country", S),
)
