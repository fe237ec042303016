SELECT s.seller_id, s.location_id, coalesce(l.orders, 0) AS orders, coalesce(l.lines, 0) AS lines, l.revenue, r.rating,
       CASE WHEN r.rating > 4 THEN 'Satisfied' WHEN r.rating > 3 THEN 'Neutral' WHEN r.rating IS NOT NULL THEN 'Unsatisfied' END AS satisfaction_level
FROM sellers s
LEFT JOIN (SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(price * items_no) AS DECIMAL(38,2)) AS revenue
           FROM order_lines GROUP BY seller_id) l USING (seller_id)
LEFT JOIN (SELECT seller_id, avg(review_score) AS rating FROM (SELECT DISTINCT seller_id, order_id FROM order_lines) JOIN reviews USING (order_id)
           GROUP BY seller_id) r USING (seller_id)
