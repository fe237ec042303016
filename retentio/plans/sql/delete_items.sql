SELECT * FROM order_lines WHERE NOT coalesce(order_details_id % 100 = 0, false)
