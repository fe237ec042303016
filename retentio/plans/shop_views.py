"""The five published shop analyses as SQL views over the stored tables.

A view is kept as text and planned anew whenever it is read, from the files that
are there at that moment, so a delivery of orders shows up without publishing again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from retentio.operators.ranking_sql import POSITIONS, bucketed, tile
from retentio.operators.shop import INTERVALS, ORDER_BUCKETS
from retentio.sources import catalog

ORDERS = """SELECT unique_id, purchase_date, order_id FROM {accounts} JOIN {purchases} ON id = customer_id"""

#: Accounts in thirds by total payments.
CUSTOMER_CLASSES = f"""
WITH per_order AS (SELECT order_id, sum(payment_value) AS v FROM {{payments}} GROUP BY order_id),
per_account AS (SELECT customer_id, sum(v) AS purchase FROM {{purchases}} JOIN per_order USING (order_id) GROUP BY customer_id),
paid AS (SELECT id, gender, age, cast(purchase AS decimal(38, 2)) AS purchase FROM {{accounts}} JOIN per_account ON id = customer_id),
{bucketed('paid', 'purchase, id')}
SELECT id, gender, age, purchase, element_at(array('Class C', 'Class B', 'Class A'), {tile('pos', 'total', 3)}) AS customer_class
FROM ({POSITIONS})"""

PURCHASE_INTERVALS = f"WITH orders AS ({ORDERS}), {ORDER_BUCKETS} {INTERVALS}"

PURCHASE_MONTHS = f"""
SELECT unique_id, cast(trunc(purchase_date, 'month') AS date) AS purchase_month
FROM (SELECT DISTINCT unique_id, purchase_date FROM ({ORDERS}))"""

MONTHLY_PURCHASE_COUNTS = f"""
SELECT purchase_month, count(*) AS purchases FROM ({PURCHASE_MONTHS}) GROUP BY purchase_month ORDER BY purchase_month"""

#: Quarters of people by recency, frequency and monetary value, ranked in one pass over three rows per person.
RFM_SEGMENTATION = f"""
WITH per_order AS (SELECT order_id, count(*) AS n, sum(price * items_no) AS v FROM {{order_lines}} GROUP BY order_id),
kept AS (SELECT order_id, customer_id, purchase_date FROM {{purchases}} WHERE purchase_date >= TIMESTAMP_NTZ '{{since}} 00:00:00'),
per_account AS (
  SELECT customer_id, max(purchase_date) AS last, sum(n) AS n, sum(v) AS v FROM kept JOIN per_order USING (order_id) GROUP BY customer_id),
metrics AS (
  SELECT unique_id, int(datediff((SELECT max(purchase_date) + INTERVAL 1 DAY FROM {{purchases}}), max(last))) AS recency,
    sum(n) AS frequency, cast(sum(v) AS decimal(38, 2)) AS monetary
  FROM {{accounts}} JOIN per_account ON id = customer_id GROUP BY unique_id),
stacked AS (
  SELECT unique_id, stack(3, 0, cast(-recency AS decimal(38, 2)), 1, cast(frequency AS decimal(38, 2)), 2, monetary) AS (measure, value)
  FROM metrics),
{bucketed('stacked', 'measure, value, unique_id')},
tiles AS (
  SELECT unique_id, max(if(measure = 0, tile, NULL)) AS r, max(if(measure = 1, tile, NULL)) AS f, max(if(measure = 2, tile, NULL)) AS m
  FROM (SELECT unique_id, measure, {tile('(pos - measure * (total div 3))', '(total div 3)', 4)} AS tile FROM ({POSITIONS}))
  GROUP BY unique_id)
SELECT unique_id, recency, frequency, monetary, r, f, m, concat(r, f, m) AS rfm_segment, r + f + m AS rfm_score
FROM metrics JOIN tiles USING (unique_id)"""

VIEWS = {
    "customer_classes": CUSTOMER_CLASSES,
    "purchase_intervals": PURCHASE_INTERVALS,
    "purchase_months": PURCHASE_MONTHS,
    "monthly_purchase_counts": MONTHLY_PURCHASE_COUNTS,
    "rfm_segmentation": RFM_SEGMENTATION,
}
TABLES = ("accounts", "purchases", "order_lines", "payments")


def publish(spark: SparkSession, folders: Mapping[str, str], since: str) -> DataFrame:
    """Publish the analyses over the Parquet folders of the four tables; return (view_name, rows) of each.

    Files added to a folder later are seen by every later read of the views.
    """
    tables = {name: catalog.folder_sql(folders[name]) for name in TABLES}
    return catalog.publish_views(spark, {name: text.format(**tables, since=since) for name, text in VIEWS.items()})
