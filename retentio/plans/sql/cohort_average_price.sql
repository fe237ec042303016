WITH lines AS ({retail_valid}),
k AS (SELECT *, CAST(date_trunc('month', min(purchase_time) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
      FROM lines WHERE customer_id IS NOT NULL)
SELECT cohort_month,
       CAST(12 * (year(purchase_time) - year(cohort_month)) + month(purchase_time) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
       CAST(sum(unit_price) AS DOUBLE) / count(*) / 10.0 AS avg_price
FROM k GROUP BY 1, 2
