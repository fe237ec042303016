WITH c AS (
  SELECT cohort_month,
         CAST(12 * (year(purchase_month) - year(cohort_month)) + month(purchase_month) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
         count(*) AS customers
  FROM (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_time) AS DATE) AS purchase_month
          FROM ({retail_valid}) WHERE customer_id IS NOT NULL)
  ) GROUP BY 1, 2)
SELECT cohort_month,
       CAST(max(CASE WHEN cohort_index = 1 THEN customers END) AS BIGINT) AS m1,
       CAST(max(CASE WHEN cohort_index = 2 THEN customers END) AS BIGINT) AS m2,
       CAST(max(CASE WHEN cohort_index = 3 THEN customers END) AS BIGINT) AS m3,
       CAST(max(CASE WHEN cohort_index = 4 THEN customers END) AS BIGINT) AS m4,
       CAST(max(CASE WHEN cohort_index = 5 THEN customers END) AS BIGINT) AS m5,
       CAST(max(CASE WHEN cohort_index = 6 THEN customers END) AS BIGINT) AS m6,
       CAST(max(CASE WHEN cohort_index = 7 THEN customers END) AS BIGINT) AS m7,
       CAST(max(CASE WHEN cohort_index = 8 THEN customers END) AS BIGINT) AS m8,
       CAST(max(CASE WHEN cohort_index = 9 THEN customers END) AS BIGINT) AS m9,
       CAST(max(CASE WHEN cohort_index = 10 THEN customers END) AS BIGINT) AS m10,
       CAST(max(CASE WHEN cohort_index = 11 THEN customers END) AS BIGINT) AS m11,
       CAST(max(CASE WHEN cohort_index = 12 THEN customers END) AS BIGINT) AS m12,
       CAST(max(CASE WHEN cohort_index = 13 THEN customers END) AS BIGINT) AS m13,
       CAST(max(CASE WHEN cohort_index = 14 THEN customers END) AS BIGINT) AS m14,
       CAST(max(CASE WHEN cohort_index = 15 THEN customers END) AS BIGINT) AS m15,
       CAST(max(CASE WHEN cohort_index = 16 THEN customers END) AS BIGINT) AS m16,
       CAST(max(CASE WHEN cohort_index = 17 THEN customers END) AS BIGINT) AS m17,
       CAST(max(CASE WHEN cohort_index = 18 THEN customers END) AS BIGINT) AS m18,
       CAST(max(CASE WHEN cohort_index = 19 THEN customers END) AS BIGINT) AS m19,
       CAST(max(CASE WHEN cohort_index = 20 THEN customers END) AS BIGINT) AS m20,
       CAST(max(CASE WHEN cohort_index = 21 THEN customers END) AS BIGINT) AS m21,
       CAST(max(CASE WHEN cohort_index = 22 THEN customers END) AS BIGINT) AS m22,
       CAST(max(CASE WHEN cohort_index = 23 THEN customers END) AS BIGINT) AS m23,
       CAST(max(CASE WHEN cohort_index = 24 THEN customers END) AS BIGINT) AS m24,
       CAST(max(CASE WHEN cohort_index = 25 THEN customers END) AS BIGINT) AS m25,
       CAST(max(CASE WHEN cohort_index = 26 THEN customers END) AS BIGINT) AS m26
FROM c GROUP BY cohort_month
