SELECT i.order_details_id, o.order_id, o.customer_id, a.unique_id, o.purchase_date, o.status,
       i.product_id, i.seller_id, i.price, i.items_no
FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN order_lines i ON i.order_id = o.order_id
