SELECT * FROM ({retail_valid})
ORDER BY purchase_time NULLS FIRST, order_id NULLS FIRST, stock_code NULLS FIRST, quantity NULLS FIRST,
         unit_price NULLS FIRST, customer_id NULLS FIRST, description NULLS FIRST, country NULLS FIRST
LIMIT 5
