SELECT p.unique_id, rv.revenue, pr.priority, sa.rating, sa.satisfaction_level, oi.order_id, oi.status, sg.rfm_segment
FROM (SELECT DISTINCT unique_id FROM accounts) p
LEFT JOIN ({shop_revenue}) rv ON rv.unique_id = p.unique_id
LEFT JOIN (
  SELECT q.unique_id,
         CASE WHEN r.revenue * CAST(s.n AS DECIMAL(18,0)) > s.t THEN 'High Priority Customer'
              ELSE 'Low Priority Customer' END AS priority
  FROM (SELECT DISTINCT unique_id FROM accounts) q
  LEFT JOIN ({shop_revenue}) r ON r.unique_id = q.unique_id
  CROSS JOIN (SELECT sum(revenue) AS t, count(revenue) AS n FROM ({shop_revenue})) s
) pr ON pr.unique_id = p.unique_id
LEFT JOIN ({shop_satisfaction}) sa ON sa.unique_id = p.unique_id
LEFT JOIN ({shop_order_info}) oi ON oi.unique_id = p.unique_id
LEFT JOIN ({shop_rfm_segmentation}) sg ON sg.unique_id = p.unique_id
