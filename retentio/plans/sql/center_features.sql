WITH x AS ({retail_log_features}),
s AS (
  SELECT avg(recency) AS m_recency,
         avg(frequency) AS m_frequency,
         avg(monetary) AS m_monetary,
         avg(recency_log) AS m_recency_log,
         avg(frequency_log) AS m_frequency_log,
         avg(monetary_log) AS m_monetary_log
  FROM x
)
SELECT customer_id,
       recency - s.m_recency AS recency,
       frequency - s.m_frequency AS frequency,
       monetary - s.m_monetary AS monetary,
       recency_log - s.m_recency_log AS recency_log,
       frequency_log - s.m_frequency_log AS frequency_log,
       monetary_log - s.m_monetary_log AS monetary_log
FROM x CROSS JOIN s
