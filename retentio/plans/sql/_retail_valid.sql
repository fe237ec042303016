-- Retail lines whose purchase time reads as M/D/YYYY H:MM naming a real time.
SELECT order_id, stock_code, description, quantity,
       CAST(try_strptime(purchase_date, '%m/%d/%Y %H:%M') AS TIMESTAMP) AS purchase_time,
       unit_price, customer_id, country
FROM retail_lines
WHERE regexp_full_match(purchase_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
  AND try_strptime(purchase_date, '%m/%d/%Y %H:%M') IS NOT NULL
