WITH lines AS ({retail_valid}),
f AS (SELECT customer_id, CAST(date_trunc('month', min(purchase_time)) AS DATE) AS cohort_month
      FROM lines WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM f GROUP BY 1
