WITH lines AS ({retail_valid}),
snap AS (SELECT max(purchase_time) + INTERVAL 1 DAY AS s FROM lines)
SELECT customer_id,
       CAST(floor(epoch_us((SELECT s FROM snap) - max(purchase_time)) / 86400000000) AS INTEGER) AS recency,
       CAST(count(order_id) AS BIGINT) AS frequency,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS monetary
FROM lines WHERE customer_id IS NOT NULL GROUP BY 1
