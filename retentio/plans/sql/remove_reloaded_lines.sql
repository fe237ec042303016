SELECT min(order_details_id) AS order_details_id, order_id, order_item_id, product_id, seller_id, price, items_no
FROM order_lines GROUP BY order_id, order_item_id, product_id, seller_id, price, items_no
