SELECT unique_id,
       CAST(date_diff('day', CAST(max(purchase_date) AS DATE),
                      CAST((SELECT max(purchase_date) + INTERVAL 1 DAY FROM purchases) AS DATE)) AS INTEGER) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(sum(v) AS DECIMAL(38,2)) AS monetary
FROM (
  SELECT a.unique_id, o.purchase_date, i.price * i.items_no AS v
  FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN order_lines i ON i.order_id = o.order_id
  WHERE o.purchase_date >= TIMESTAMP '2017-10-17 00:00:00'
)
GROUP BY unique_id
