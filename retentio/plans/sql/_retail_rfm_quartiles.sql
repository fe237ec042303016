SELECT customer_id, recency, frequency, monetary, r, f, m,
       concat(r, f, m) AS rfm_segment, CAST(r + f + m AS INTEGER) AS rfm_score
FROM (
  SELECT c.*,
         CAST(5 - CAST(1 + CASE WHEN CAST(c.recency AS DOUBLE) > e.er[2] THEN 1 ELSE 0 END + CASE WHEN CAST(c.recency AS DOUBLE) > e.er[3] THEN 1 ELSE 0 END + CASE WHEN CAST(c.recency AS DOUBLE) > e.er[4] THEN 1 ELSE 0 END AS INTEGER) AS INTEGER) AS r,
         CAST(1 + CASE WHEN CAST(c.frequency AS DOUBLE) > e.ef[2] THEN 1 ELSE 0 END + CASE WHEN CAST(c.frequency AS DOUBLE) > e.ef[3] THEN 1 ELSE 0 END + CASE WHEN CAST(c.frequency AS DOUBLE) > e.ef[4] THEN 1 ELSE 0 END AS INTEGER) AS f,
         CAST(1 + CASE WHEN CAST(c.monetary AS DOUBLE) > e.em[2] THEN 1 ELSE 0 END + CASE WHEN CAST(c.monetary AS DOUBLE) > e.em[3] THEN 1 ELSE 0 END + CASE WHEN CAST(c.monetary AS DOUBLE) > e.em[4] THEN 1 ELSE 0 END AS INTEGER) AS m
  FROM ({retail_rfm}) c CROSS JOIN (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS er,
           quantile_cont(CAST(frequency AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS ef,
           quantile_cont(CAST(monetary AS DOUBLE), [0, 0.25, 0.5, 0.75, 1]) AS em
    FROM ({retail_rfm})
  ) e
)
