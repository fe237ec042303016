SELECT order_details_id, order_id, order_item_id, product_id, seller_id,
       CAST(price * CAST(1.20 AS DECIMAL(3,2)) AS DECIMAL(22,4)) AS price, items_no
FROM order_lines
