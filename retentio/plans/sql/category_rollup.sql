SELECT p.category, p.subcategory, CAST(count(*) AS BIGINT) AS items,
       CAST(grouping(p.category, p.subcategory) AS INTEGER) AS level
FROM products p JOIN order_lines i ON i.product_id = p.product_id
GROUP BY ROLLUP (p.category, p.subcategory)
