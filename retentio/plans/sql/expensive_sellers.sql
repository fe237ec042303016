WITH pairs AS (
  SELECT DISTINCT i.product_id, i.price FROM order_lines i
  WHERE i.price IS NOT NULL AND i.product_id IN (SELECT product_id FROM products)
),
s AS (SELECT sum(price) AS t, count(*) AS n FROM pairs)
SELECT DISTINCT se.seller_id, se.location_id
FROM sellers se JOIN order_lines i ON i.seller_id = se.seller_id CROSS JOIN s
WHERE i.price * CAST(s.n AS DECIMAL(18,0)) > s.t
