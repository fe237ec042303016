WITH r AS ({shop_revenue}),
s AS (SELECT sum(revenue) AS t, count(revenue) AS n FROM r),
p AS (SELECT DISTINCT unique_id FROM accounts)
SELECT p.unique_id,
       CASE WHEN r.revenue * CAST(s.n AS DECIMAL(18,0)) > s.t THEN 'High Priority Customer'
            ELSE 'Low Priority Customer' END AS priority
FROM p LEFT JOIN r ON r.unique_id = p.unique_id CROSS JOIN s
