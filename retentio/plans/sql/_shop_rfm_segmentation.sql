SELECT unique_id, recency, frequency, monetary, r, f, m,
       concat(r, f, m) AS rfm_segment, CAST(r + f + m AS INTEGER) AS rfm_score
FROM (
  SELECT *,
         CAST(ntile(4) OVER (ORDER BY recency DESC NULLS LAST, unique_id) AS INTEGER) AS r,
         CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, unique_id) AS INTEGER) AS f,
         CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, unique_id) AS INTEGER) AS m
  FROM ({shop_rfm_window})
)
