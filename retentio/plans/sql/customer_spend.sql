WITH lines AS ({retail_valid})
SELECT customer_id, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS spend
FROM lines WHERE customer_id IS NOT NULL GROUP BY 1
