WITH k AS (
  SELECT *, CAST(date_trunc('month', min(purchase_time) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
  FROM ({retail_valid}) WHERE customer_id IS NOT NULL
),
a AS (
  SELECT cohort_month,
         CAST(12 * (year(purchase_time) - year(cohort_month)) + month(purchase_time) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
         CAST(sum(unit_price) AS DOUBLE) / count(*) / 10.0 AS avg_price
  FROM k GROUP BY 1, 2
)
SELECT cohort_month,
       max(CASE WHEN cohort_index = 1 THEN round_even(avg_price * 10, 0) / 10 END) AS m1,
       max(CASE WHEN cohort_index = 2 THEN round_even(avg_price * 10, 0) / 10 END) AS m2,
       max(CASE WHEN cohort_index = 3 THEN round_even(avg_price * 10, 0) / 10 END) AS m3,
       max(CASE WHEN cohort_index = 4 THEN round_even(avg_price * 10, 0) / 10 END) AS m4,
       max(CASE WHEN cohort_index = 5 THEN round_even(avg_price * 10, 0) / 10 END) AS m5,
       max(CASE WHEN cohort_index = 6 THEN round_even(avg_price * 10, 0) / 10 END) AS m6,
       max(CASE WHEN cohort_index = 7 THEN round_even(avg_price * 10, 0) / 10 END) AS m7,
       max(CASE WHEN cohort_index = 8 THEN round_even(avg_price * 10, 0) / 10 END) AS m8,
       max(CASE WHEN cohort_index = 9 THEN round_even(avg_price * 10, 0) / 10 END) AS m9,
       max(CASE WHEN cohort_index = 10 THEN round_even(avg_price * 10, 0) / 10 END) AS m10,
       max(CASE WHEN cohort_index = 11 THEN round_even(avg_price * 10, 0) / 10 END) AS m11,
       max(CASE WHEN cohort_index = 12 THEN round_even(avg_price * 10, 0) / 10 END) AS m12,
       max(CASE WHEN cohort_index = 13 THEN round_even(avg_price * 10, 0) / 10 END) AS m13,
       max(CASE WHEN cohort_index = 14 THEN round_even(avg_price * 10, 0) / 10 END) AS m14,
       max(CASE WHEN cohort_index = 15 THEN round_even(avg_price * 10, 0) / 10 END) AS m15,
       max(CASE WHEN cohort_index = 16 THEN round_even(avg_price * 10, 0) / 10 END) AS m16,
       max(CASE WHEN cohort_index = 17 THEN round_even(avg_price * 10, 0) / 10 END) AS m17,
       max(CASE WHEN cohort_index = 18 THEN round_even(avg_price * 10, 0) / 10 END) AS m18,
       max(CASE WHEN cohort_index = 19 THEN round_even(avg_price * 10, 0) / 10 END) AS m19,
       max(CASE WHEN cohort_index = 20 THEN round_even(avg_price * 10, 0) / 10 END) AS m20,
       max(CASE WHEN cohort_index = 21 THEN round_even(avg_price * 10, 0) / 10 END) AS m21,
       max(CASE WHEN cohort_index = 22 THEN round_even(avg_price * 10, 0) / 10 END) AS m22,
       max(CASE WHEN cohort_index = 23 THEN round_even(avg_price * 10, 0) / 10 END) AS m23,
       max(CASE WHEN cohort_index = 24 THEN round_even(avg_price * 10, 0) / 10 END) AS m24,
       max(CASE WHEN cohort_index = 25 THEN round_even(avg_price * 10, 0) / 10 END) AS m25,
       max(CASE WHEN cohort_index = 26 THEN round_even(avg_price * 10, 0) / 10 END) AS m26
FROM a GROUP BY cohort_month
