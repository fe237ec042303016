WITH s AS (
  SELECT customer_id, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS spend
  FROM ({retail_valid}) WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT s.customer_id, s.spend, CAST(1 + CASE WHEN CAST(s.spend AS DOUBLE) > e.q[2] THEN 1 ELSE 0 END + CASE WHEN CAST(s.spend AS DOUBLE) > e.q[3] THEN 1 ELSE 0 END + CASE WHEN CAST(s.spend AS DOUBLE) > e.q[4] THEN 1 ELSE 0 END AS INTEGER) AS spend_quartile
FROM s CROSS JOIN (SELECT quantile_cont(CAST(spend AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS q FROM s) e
