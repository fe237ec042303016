SELECT k.order_id, o.status, CAST(coalesce(l.due, 0) AS DECIMAL(38,2)) AS due, CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid,
       CAST(coalesce(p.paid, 0) - coalesce(l.due, 0) AS DECIMAL(38,2)) AS balance
FROM (SELECT order_id FROM purchases UNION SELECT order_id FROM order_lines UNION SELECT order_id FROM payments) k
LEFT JOIN purchases o USING (order_id)
LEFT JOIN (SELECT order_id, sum(price * items_no) AS due FROM order_lines GROUP BY order_id) l USING (order_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id) p USING (order_id)
