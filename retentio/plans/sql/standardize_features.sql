WITH x AS ({retail_log_features}),
s AS (
  SELECT avg(recency) AS m_recency,
         stddev_pop(recency) AS sp_recency,
         avg(frequency) AS m_frequency,
         stddev_pop(frequency) AS sp_frequency,
         avg(monetary) AS m_monetary,
         stddev_pop(monetary) AS sp_monetary,
         avg(recency_log) AS m_recency_log,
         stddev_pop(recency_log) AS sp_recency_log,
         avg(frequency_log) AS m_frequency_log,
         stddev_pop(frequency_log) AS sp_frequency_log,
         avg(monetary_log) AS m_monetary_log,
         stddev_pop(monetary_log) AS sp_monetary_log
  FROM x
)
SELECT customer_id,
       CASE WHEN recency IS NULL THEN NULL WHEN s.sp_recency > 0 THEN (recency - s.m_recency) / s.sp_recency ELSE 0.0 END AS recency,
       CASE WHEN frequency IS NULL THEN NULL WHEN s.sp_frequency > 0 THEN (frequency - s.m_frequency) / s.sp_frequency ELSE 0.0 END AS frequency,
       CASE WHEN monetary IS NULL THEN NULL WHEN s.sp_monetary > 0 THEN (monetary - s.m_monetary) / s.sp_monetary ELSE 0.0 END AS monetary,
       CASE WHEN recency_log IS NULL THEN NULL WHEN s.sp_recency_log > 0 THEN (recency_log - s.m_recency_log) / s.sp_recency_log ELSE 0.0 END AS recency_log,
       CASE WHEN frequency_log IS NULL THEN NULL WHEN s.sp_frequency_log > 0 THEN (frequency_log - s.m_frequency_log) / s.sp_frequency_log ELSE 0.0 END AS frequency_log,
       CASE WHEN monetary_log IS NULL THEN NULL WHEN s.sp_monetary_log > 0 THEN (monetary_log - s.m_monetary_log) / s.sp_monetary_log ELSE 0.0 END AS monetary_log
FROM x CROSS JOIN s
