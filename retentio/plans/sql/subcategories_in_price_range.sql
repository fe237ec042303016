SELECT DISTINCT p.subcategory FROM products p JOIN order_lines i ON i.product_id = p.product_id
WHERE i.price BETWEEN 10.00 AND 20.00
