SELECT unique_id, rating,
       CASE WHEN rating > 4 THEN 'Satisfied' WHEN rating > 3 THEN 'Neutral' ELSE 'Unsatisfied' END AS satisfaction_level
FROM (
  SELECT a.unique_id,
         CASE WHEN count(r.review_score) > 0
              THEN CAST(sum(r.review_score) // count(r.review_score) AS INTEGER) END AS rating
  FROM accounts a JOIN purchases o ON a.id = o.customer_id JOIN reviews r ON r.order_id = o.order_id
  GROUP BY a.unique_id
)
