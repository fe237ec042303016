SELECT customer_id,
       CAST(floor(epoch_us((SELECT max(purchase_time) + INTERVAL 1 DAY FROM ({retail_valid})) - max(purchase_time)) / 86400000000) AS INTEGER) AS recency,
       CAST(count(order_id) AS BIGINT) AS frequency,
       CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS monetary
FROM ({retail_valid}) WHERE customer_id IS NOT NULL GROUP BY 1
