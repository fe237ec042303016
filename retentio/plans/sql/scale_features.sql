WITH x AS ({retail_log_features}),
s AS (
  SELECT stddev_samp(recency) AS sd_recency,
         stddev_samp(frequency) AS sd_frequency,
         stddev_samp(monetary) AS sd_monetary,
         stddev_samp(recency_log) AS sd_recency_log,
         stddev_samp(frequency_log) AS sd_frequency_log,
         stddev_samp(monetary_log) AS sd_monetary_log
  FROM x
)
SELECT customer_id,
       CASE WHEN s.sd_recency > 0 THEN recency / s.sd_recency END AS recency,
       CASE WHEN s.sd_frequency > 0 THEN frequency / s.sd_frequency END AS frequency,
       CASE WHEN s.sd_monetary > 0 THEN monetary / s.sd_monetary END AS monetary,
       CASE WHEN s.sd_recency_log > 0 THEN recency_log / s.sd_recency_log END AS recency_log,
       CASE WHEN s.sd_frequency_log > 0 THEN frequency_log / s.sd_frequency_log END AS frequency_log,
       CASE WHEN s.sd_monetary_log > 0 THEN monetary_log / s.sd_monetary_log END AS monetary_log
FROM x CROSS JOIN s
