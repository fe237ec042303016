SELECT id, gender, age, purchase,
       CASE WHEN g = 3 THEN 'Class A' WHEN g = 2 THEN 'Class B' ELSE 'Class C' END AS customer_class
FROM (
  SELECT *, ntile(3) OVER (ORDER BY purchase ASC NULLS FIRST, id ASC) AS g
  FROM (
    SELECT a.id, a.gender, a.age, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS purchase
    FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN payments p ON p.order_id = o.order_id
    GROUP BY a.id, a.gender, a.age
  )
)
