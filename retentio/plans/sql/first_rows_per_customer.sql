WITH lines AS ({retail_valid}),
r AS (SELECT customer_id, purchase_time,
             row_number() OVER (PARTITION BY customer_id ORDER BY purchase_time) AS position
      FROM lines WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(position AS INTEGER) AS position, purchase_time FROM r WHERE position <= 5
