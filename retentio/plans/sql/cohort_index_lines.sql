WITH lines AS ({retail_valid}),
k AS (SELECT *, min(purchase_time) OVER (PARTITION BY customer_id) AS first_purchase
      FROM lines WHERE customer_id IS NOT NULL)
SELECT customer_id, order_id, stock_code, quantity, unit_price, purchase_time, first_purchase,
       CAST(date_trunc('month', purchase_time) AS DATE) AS purchase_month,
       CAST(date_trunc('month', first_purchase) AS DATE) AS cohort_month,
       CAST(12 * (year(purchase_time) - year(first_purchase)) + month(purchase_time) - month(first_purchase) + 1 AS INTEGER) AS cohort_index,
       CAST(day(purchase_time) - day(first_purchase) AS INTEGER) AS day_offset
FROM k
