WITH orders AS (SELECT a.unique_id, o.order_id FROM accounts a JOIN purchases o ON a.id = o.customer_id),
revenue AS ({shop_revenue})
SELECT w.unique_id, i.order_id, i.status,
       CASE WHEN v.revenue > (SELECT avg(CAST(revenue AS DOUBLE)) FROM revenue) THEN 'High Priority Customer' ELSE 'Low Priority Customer' END AS priority,
       coalesce(p.n, 0) AS payments, p.paid, r.rating,
       CASE WHEN r.n IS NULL THEN NULL WHEN r.rating > 4 THEN 'Satisfied' WHEN r.rating > 3 THEN 'Neutral' ELSE 'Unsatisfied' END AS satisfaction_level
FROM (SELECT DISTINCT unique_id FROM signups) w
LEFT JOIN ({shop_order_info}) i USING (unique_id)
LEFT JOIN revenue v USING (unique_id)
LEFT JOIN (SELECT unique_id, count(*) AS n, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid FROM orders JOIN payments USING (order_id) GROUP BY unique_id) p USING (unique_id)
LEFT JOIN (SELECT unique_id, count(*) AS n, avg(review_score) AS rating FROM orders JOIN reviews USING (order_id) GROUP BY unique_id) r USING (unique_id)
