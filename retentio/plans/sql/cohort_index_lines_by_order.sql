SELECT customer_id, order_id, purchase_time, cohort_month,
       CAST(date_diff('month', cohort_month, date_trunc('month', purchase_time)) + 1 AS INTEGER) AS cohort_index
FROM (
  SELECT *, CAST(date_trunc('month', min(purchase_time) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM (SELECT customer_id, order_id, min(purchase_time) AS purchase_time FROM ({retail_valid})
        WHERE customer_id IS NOT NULL GROUP BY customer_id, order_id)
)
