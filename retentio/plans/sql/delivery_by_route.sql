WITH places AS (SELECT location_id, lower(rtrim(state, ' ')) AS state FROM locations),
routes AS (
  SELECT DISTINCT o.order_id, ls.state AS seller_state, la.state AS buyer_state, epoch_us(o.delivered_at - o.purchase_date) / 86400000000 AS days
  FROM purchases o JOIN order_lines i USING (order_id)
  LEFT JOIN sellers s ON s.seller_id = i.seller_id LEFT JOIN places ls ON ls.location_id = s.location_id
  LEFT JOIN accounts a ON a.id = o.customer_id LEFT JOIN places la ON la.location_id = a.location_id
  WHERE o.delivered_at >= o.purchase_date),
scores AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS c FROM reviews GROUP BY order_id)
SELECT seller_state, buyer_state, count(*) AS orders, quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
       CASE WHEN sum(c) > 0 THEN sum(s) / sum(c) END AS rating
FROM routes LEFT JOIN scores USING (order_id) GROUP BY seller_state, buyer_state
