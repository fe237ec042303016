WITH k AS (
  SELECT 'locations' AS t, CAST(location_id AS VARCHAR) AS k FROM locations
  UNION ALL SELECT 'accounts', id FROM accounts
  UNION ALL SELECT 'products', product_id FROM products
  UNION ALL SELECT 'sellers', seller_id FROM sellers
  UNION ALL SELECT 'purchases', order_id FROM purchases
  UNION ALL SELECT 'order_lines', CAST(order_details_id AS VARCHAR) FROM order_lines
),
c AS (SELECT t, k, count(*) OVER (PARTITION BY t, k) AS n FROM k),
keyed AS (
  SELECT t AS table_name, CAST(count(*) AS BIGINT) AS rows_in,
         CAST(sum(CASE WHEN k IS NOT NULL AND n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS rows_loaded
  FROM c GROUP BY t
)
SELECT table_name, rows_in, rows_loaded, rows_in - rows_loaded AS rows_rejected FROM keyed
UNION ALL SELECT 'payments', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM payments
UNION ALL SELECT 'reviews', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM reviews
