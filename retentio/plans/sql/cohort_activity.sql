WITH lines AS ({retail_valid}),
cm AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_time) AS DATE) AS purchase_month
  FROM lines WHERE customer_id IS NOT NULL
),
c AS (SELECT *, min(purchase_month) OVER (PARTITION BY customer_id) AS cohort_month FROM cm)
SELECT cohort_month,
       CAST(12 * (year(purchase_month) - year(cohort_month)) + month(purchase_month) - month(cohort_month) + 1 AS INTEGER) AS cohort_index,
       CAST(count(*) AS BIGINT) AS customers
FROM c GROUP BY 1, 2
