-- Rows of each referring column: all, without a value, and with a value that the other table lacks.
SELECT 'accounts' AS table_name, 'location_id' AS column_name, count(*) AS total, count(*) - count(location_id) AS missing,
       count(*) FILTER (location_id NOT IN (SELECT location_id FROM locations)) AS unmatched FROM accounts
UNION ALL SELECT 'sellers', 'location_id', count(*), count(*) - count(location_id),
       count(*) FILTER (location_id NOT IN (SELECT location_id FROM locations)) FROM sellers
UNION ALL SELECT 'purchases', 'customer_id', count(*), count(*) - count(customer_id),
       count(*) FILTER (customer_id NOT IN (SELECT id FROM accounts)) FROM purchases
UNION ALL SELECT 'order_lines', 'order_id', count(*), count(*) - count(order_id),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM purchases)) FROM order_lines
UNION ALL SELECT 'payments', 'order_id', count(*), count(*) - count(order_id),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM purchases)) FROM payments
UNION ALL SELECT 'reviews', 'order_id', count(*), count(*) - count(order_id),
       count(*) FILTER (order_id NOT IN (SELECT order_id FROM purchases)) FROM reviews
UNION ALL SELECT 'order_lines', 'product_id', count(*), count(*) - count(product_id),
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM products)) FROM order_lines
UNION ALL SELECT 'order_lines', 'seller_id', count(*), count(*) - count(seller_id),
       count(*) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers)) FROM order_lines
