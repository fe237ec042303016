SELECT rfm_level,
       round_even(avg(CAST(recency AS DOUBLE)) * 10, 0) / 10 AS recency_mean,
       round_even(avg(CAST(frequency AS DOUBLE)) * 10, 0) / 10 AS frequency_mean,
       round_even(CAST(sum(monetary) AS DOUBLE) / count(*) * 10, 0) / 10 AS monetary_mean,
       CAST(count(*) AS BIGINT) AS customers
FROM ({retail_rfm_levels}) GROUP BY 1
