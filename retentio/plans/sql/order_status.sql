WITH k AS (SELECT DISTINCT order_id FROM payments WHERE order_id IS NOT NULL)
SELECT k.order_id, o.status FROM k LEFT JOIN purchases o ON o.order_id = k.order_id
