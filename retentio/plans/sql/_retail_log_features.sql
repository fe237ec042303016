SELECT customer_id, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
       CAST(monetary AS DOUBLE) AS monetary,
       CASE WHEN recency > 0 THEN ln(recency) END AS recency_log,
       CASE WHEN frequency > 0 THEN ln(frequency) END AS frequency_log,
       CASE WHEN monetary > 0 THEN ln(CAST(monetary AS DOUBLE)) END AS monetary_log
FROM ({retail_rfm})
