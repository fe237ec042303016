"""Jobs over the shop tables (accounts, purchases, order lines, payments, reviews, catalogue)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retentio.operators import forecast, people, shop, trade
from retentio.plans import shop_views
from retentio.session import job_dir
from retentio.sources import catalog, layout, store
from retentio.sources.schemas import ACCOUNTS, SHOP_KEYS
from retentio.sources.tables import Shop, read_table, table_path


# Parameters of the standard instances of the parameterised jobs.
STATE = "Águas Claras do Sul"
PRICE_LOW, PRICE_HIGH = "10.00", "20.00"
RFM_SINCE = "2017-10-17"
SATISFACTION_LEVEL = "Satisfied"


def customer_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_order_lines(s.accounts, s.purchases, s.order_lines)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_revenue(s.accounts, s.purchases, s.order_lines)


def customer_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_priority(s.accounts, s.purchases, s.order_lines)


def customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_payments(s.accounts, s.purchases, s.payments)


def customer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_satisfaction(s.accounts, s.purchases, s.reviews, SATISFACTION_LEVEL)


def order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.order_info(s.accounts, s.purchases)


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.order_status(s.payments, s.purchases)


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customers_by_state(s.accounts, s.locations, STATE)


def expensive_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored as a typed table and read back."""
    s = Shop(spark, data_dir)
    return store.store(shop.expensive_sellers(s.sellers, s.order_lines, s.products), job_dir(spark, "expensive_sellers"))


def subcategories_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored as a typed table and read back."""
    s = Shop(spark, data_dir)
    found = shop.subcategories_in_price_range(s.products, s.order_lines, PRICE_LOW, PRICE_HIGH)
    return store.store(found, job_dir(spark, "subcategories_in_price_range"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.category_rollup(s.products, s.order_lines)


MAX_CATEGORIES = 2000


def _categories(products: DataFrame) -> list[str]:
    """All category names in sort order; more than a table can have as columns is an error."""
    names = [r[0] for r in products.select("category").where("category is not null").distinct().limit(MAX_CATEGORIES + 1).collect()]
    if len(names) > MAX_CATEGORIES:
        raise ValueError(f"more than {MAX_CATEGORIES} categories cannot be columns of one table")
    return sorted(names)


def _as_columns(names: list[str], taken: Sequence[str] = ()) -> list[str]:
    """Column names for categories: a number sets names apart that differ only in case."""
    used, out = {t.lower() for t in taken}, []
    for name in names:
        column, k = name, 1
        while column.lower() in used:
            k += 1
            column = f"{name} ({k})"
        used.add(column.lower())
        out.append(column)
    return out


def category_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the sold item lines of every category."""
    s = Shop(spark, data_dir)
    names = _categories(s.products)
    return shop.category_item_pivot(s.products, s.order_lines, names).toDF(*_as_columns(names))


def subcategory_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subcategories of every category, side by side."""
    s = Shop(spark, data_dir)
    names = _categories(s.products)
    return shop.subcategory_lists(s.products, names).toDF("position", *_as_columns(names, ["position"]))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.purchase_intervals(s.accounts, s.purchases)


def purchase_months(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.purchase_months(s.accounts, s.purchases)


def monthly_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.monthly_purchase_counts(s.accounts, s.purchases)


def customer_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.customer_classes(s.accounts, s.purchases, s.payments)


def customer_classes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_classes(spark, data_dir).orderBy(*shop.class_report_order())


def rfm_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return shop.rfm_window_metrics(s.accounts, s.purchases, s.order_lines, RFM_SINCE)


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop.rfm_segmentation(rfm_window_metrics(spark, data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored as a table and read back."""
    s = Shop(spark, data_dir)
    card = shop.customer_scorecard(s.accounts, s.purchases, s.order_lines, s.reviews, RFM_SINCE)
    return store.store(card, job_dir(spark, "customer_scorecard"))


ACCOUNTS_WITH_STATE = T.StructType(ACCOUNTS.fields + [T.StructField("state", T.StringType(), True)])


def accounts_by_state_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts with their state, partitioned by state; return the stored table."""
    s = Shop(spark, data_dir)
    folder = layout.write_partitioned(
        shop.accounts_with_state(s.accounts, s.locations), job_dir(spark, "accounts_by_state"), "state", "id"
    )
    stored = layout.read_partitioned(spark, folder, ACCOUNTS_WITH_STATE, "state")
    return stored.select(*[f.name for f in ACCOUNTS_WITH_STATE.fields])


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the purchases table through the identifier-checked selector."""
    tables = {name: read_table(spark, data_dir, name) for name in ("purchases", "accounts", "order_lines")}
    return catalog.select_columns(tables, "purchases", "*")


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five shop analyses under fixed view names; return each view's row count."""
    return shop_views.publish(spark, {name: table_path(data_dir, name) for name in shop_views.TABLES}, RFM_SINCE)


def monthly_active_people_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from retentio.operators import approx

    s = Shop(spark, data_dir)
    return approx.monthly_active_people_approx(s.accounts, s.purchases)


def people_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up everybody who sent a sign-up request."""
    s = Shop(spark, data_dir)
    return people.people_lookup(s.signups, s.accounts, s.purchases, s.order_lines, s.payments, s.reviews)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored as a table and read back."""
    s = Shop(spark, data_dir)
    return store.store(trade.seller_scorecard(s.sellers, s.order_lines, s.reviews), job_dir(spark, "seller_scorecard"))


def class_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return trade.class_category_sales(customer_classes(spark, data_dir), s.purchases, s.order_lines, s.products)


def shop_relations_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return trade.relations_check({name: read_table(spark, data_dir, name) for name in SHOP_KEYS})


def order_payment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return trade.order_payment_check(s.purchases, s.order_lines, s.payments)


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return trade.delivery_by_route(s.purchases, s.accounts, s.order_lines, s.sellers, s.locations, s.reviews)


# Forecast date, and the end of the months that the forecast is about.
FORECAST_FROM, FORECAST_TO = dt.datetime(2018, 7, 17), dt.datetime(2018, 10, 17)


def repeat_buyer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Shop(spark, data_dir)
    return forecast.repeat_buyer_forecast(s.accounts, s.purchases, FORECAST_FROM, FORECAST_TO)
