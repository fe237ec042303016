WITH x AS (
  SELECT a.unique_id, o.purchase_date,
         lead(o.purchase_date) OVER (PARTITION BY a.unique_id ORDER BY o.purchase_date, o.order_id) AS next_purchase
  FROM accounts a JOIN purchases o ON a.id = o.customer_id
)
SELECT unique_id, purchase_date, next_purchase,
       CAST(greatest(1, date_diff('day', CAST(purchase_date AS DATE), CAST(next_purchase AS DATE)) // 30) AS INTEGER) AS interval_months
FROM x WHERE next_purchase IS NOT NULL
