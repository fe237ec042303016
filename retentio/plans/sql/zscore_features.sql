WITH x AS ({retail_log_features}),
s AS (
  SELECT avg(recency) AS m_recency,
         stddev_samp(recency) AS sd_recency,
         avg(frequency) AS m_frequency,
         stddev_samp(frequency) AS sd_frequency,
         avg(monetary) AS m_monetary,
         stddev_samp(monetary) AS sd_monetary,
         avg(recency_log) AS m_recency_log,
         stddev_samp(recency_log) AS sd_recency_log,
         avg(frequency_log) AS m_frequency_log,
         stddev_samp(frequency_log) AS sd_frequency_log,
         avg(monetary_log) AS m_monetary_log,
         stddev_samp(monetary_log) AS sd_monetary_log
  FROM x
)
SELECT customer_id,
       CASE WHEN s.sd_recency > 0 THEN (recency - s.m_recency) / s.sd_recency END AS recency,
       CASE WHEN s.sd_frequency > 0 THEN (frequency - s.m_frequency) / s.sd_frequency END AS frequency,
       CASE WHEN s.sd_monetary > 0 THEN (monetary - s.m_monetary) / s.sd_monetary END AS monetary,
       CASE WHEN s.sd_recency_log > 0 THEN (recency_log - s.m_recency_log) / s.sd_recency_log END AS recency_log,
       CASE WHEN s.sd_frequency_log > 0 THEN (frequency_log - s.m_frequency_log) / s.sd_frequency_log END AS frequency_log,
       CASE WHEN s.sd_monetary_log > 0 THEN (monetary_log - s.m_monetary_log) / s.sd_monetary_log END AS monetary_log
FROM x CROSS JOIN s
