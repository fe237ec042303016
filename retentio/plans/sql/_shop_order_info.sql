SELECT p.unique_id, x.order_id, x.status
FROM (SELECT DISTINCT unique_id FROM accounts) p
LEFT JOIN (
  SELECT a.unique_id, o.order_id, o.status,
         row_number() OVER (PARTITION BY a.unique_id ORDER BY o.purchase_date DESC, o.order_id DESC) AS rn
  FROM accounts a JOIN purchases o ON a.id = o.customer_id
) x ON x.unique_id = p.unique_id AND x.rn = 1
