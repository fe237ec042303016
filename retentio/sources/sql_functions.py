"""SQL-callable lookups for SQL users, as Spark SQL temporary functions.

They read the shop tables by their view names (``accounts``, ``purchases``,
``order_lines``, ``payments``, ``reviews``), so register the tables as views
first (``register_tables``).  Spark inlines and decorrelates the function
bodies, so ``SELECT order_status(order_id) FROM payments`` runs as a join,
not as one lookup per row.  Apply ``customer_category`` over a table of
people (``SELECT customer_category(unique_id) FROM people``); Spark 4.1
cannot plan it on a bare literal argument.  The DataFrame operators in
``retentio.operators.shop`` compute the same results over whole tables of keys.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession

from retentio.functions.labels import HIGH_PRIORITY, LOW_PRIORITY


def register_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


FUNCTIONS = {
    "order_status": """
CREATE OR REPLACE TEMPORARY FUNCTION order_status(wanted STRING)
RETURNS STRING
RETURN (SELECT max(status) FROM purchases WHERE order_id = wanted)
""",
    "customer_category": f"""
CREATE OR REPLACE TEMPORARY FUNCTION customer_category(person STRING)
RETURNS STRING
RETURN coalesce((
  SELECT CASE WHEN r.revenue * s.buyers > s.total THEN '{HIGH_PRIORITY}' ELSE '{LOW_PRIORITY}' END
  FROM (SELECT a.unique_id, sum(i.price * i.items_no) AS revenue
        FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN order_lines i ON i.order_id = o.order_id
        GROUP BY a.unique_id) r
  CROSS JOIN (SELECT sum(revenue) AS total, count(revenue) AS buyers
              FROM (SELECT sum(i.price * i.items_no) AS revenue
                    FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN order_lines i ON i.order_id = o.order_id
                    GROUP BY a.unique_id)) s
  WHERE r.unique_id = person
), '{LOW_PRIORITY}')
""",
    "customer_payments": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_payments(person STRING)
RETURNS TABLE (order_id STRING, payment_seq INT, payment_type STRING, installments INT, payment_value DECIMAL(18,2))
RETURN
  SELECT p.order_id, p.payment_seq, p.payment_type, p.installments, p.payment_value
  FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN payments p ON p.order_id = o.order_id
  WHERE a.unique_id = person
""",
    "customer_satisfaction": """
CREATE OR REPLACE TEMPORARY FUNCTION customer_satisfaction(wanted STRING)
RETURNS TABLE (unique_id STRING, rating INT, satisfaction_level STRING)
RETURN
  SELECT unique_id, rating, satisfaction_level FROM (
    SELECT unique_id, rating,
           CASE WHEN rating > 4 THEN 'Satisfied' WHEN rating > 3 THEN 'Neutral' ELSE 'Unsatisfied' END AS satisfaction_level
    FROM (
      SELECT a.unique_id,
             CAST(CASE WHEN count(r.review_score) > 0 THEN sum(r.review_score) DIV count(r.review_score) END AS INT) AS rating
      FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN reviews r ON r.order_id = o.order_id
      GROUP BY a.unique_id))
  WHERE wanted IS NULL OR lower(rtrim(satisfaction_level)) = lower(rtrim(wanted))
""",
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions; return their names."""
    for text in FUNCTIONS.values():
        spark.sql(text)
    return list(FUNCTIONS)
