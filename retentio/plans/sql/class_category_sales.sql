SELECT c.customer_class, p.category, count(DISTINCT c.id) AS accounts, count(*) AS lines, CAST(sum(i.price * i.items_no) AS DECIMAL(38,2)) AS revenue
FROM ({shop_classes}) c JOIN purchases o ON o.customer_id = c.id JOIN order_lines i USING (order_id) JOIN products p USING (product_id)
GROUP BY c.customer_class, p.category
