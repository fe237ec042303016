SELECT a.unique_id, CAST(sum(i.price * i.items_no) AS DECIMAL(38,2)) AS revenue
FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN order_lines i ON i.order_id = o.order_id
GROUP BY a.unique_id
