WITH x AS ({retail_log_features})
SELECT 'recency' AS feature, CAST(count(recency) AS BIGINT) AS n, avg(recency) AS mean, stddev_samp(recency) AS std, min(recency) AS min,
       quantile_cont(recency, 0.25) AS q25, quantile_cont(recency, 0.5) AS q50, quantile_cont(recency, 0.75) AS q75, max(recency) AS max
FROM x
UNION ALL
SELECT 'frequency' AS feature, CAST(count(frequency) AS BIGINT) AS n, avg(frequency) AS mean, stddev_samp(frequency) AS std, min(frequency) AS min,
       quantile_cont(frequency, 0.25) AS q25, quantile_cont(frequency, 0.5) AS q50, quantile_cont(frequency, 0.75) AS q75, max(frequency) AS max
FROM x
UNION ALL
SELECT 'monetary' AS feature, CAST(count(monetary) AS BIGINT) AS n, avg(monetary) AS mean, stddev_samp(monetary) AS std, min(monetary) AS min,
       quantile_cont(monetary, 0.25) AS q25, quantile_cont(monetary, 0.5) AS q50, quantile_cont(monetary, 0.75) AS q75, max(monetary) AS max
FROM x
UNION ALL
SELECT 'recency_log' AS feature, CAST(count(recency_log) AS BIGINT) AS n, avg(recency_log) AS mean, stddev_samp(recency_log) AS std, min(recency_log) AS min,
       quantile_cont(recency_log, 0.25) AS q25, quantile_cont(recency_log, 0.5) AS q50, quantile_cont(recency_log, 0.75) AS q75, max(recency_log) AS max
FROM x
UNION ALL
SELECT 'frequency_log' AS feature, CAST(count(frequency_log) AS BIGINT) AS n, avg(frequency_log) AS mean, stddev_samp(frequency_log) AS std, min(frequency_log) AS min,
       quantile_cont(frequency_log, 0.25) AS q25, quantile_cont(frequency_log, 0.5) AS q50, quantile_cont(frequency_log, 0.75) AS q75, max(frequency_log) AS max
FROM x
UNION ALL
SELECT 'monetary_log' AS feature, CAST(count(monetary_log) AS BIGINT) AS n, avg(monetary_log) AS mean, stddev_samp(monetary_log) AS std, min(monetary_log) AS min,
       quantile_cont(monetary_log, 0.25) AS q25, quantile_cont(monetary_log, 0.5) AS q50, quantile_cont(monetary_log, 0.75) AS q75, max(monetary_log) AS max
FROM x
