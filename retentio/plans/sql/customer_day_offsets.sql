WITH lines AS ({retail_valid}),
k AS (SELECT customer_id, day(purchase_time) - day(min(purchase_time) OVER (PARTITION BY customer_id)) AS d
      FROM lines WHERE customer_id IS NOT NULL)
SELECT customer_id, CAST(sum(d) AS BIGINT) AS cohort_days FROM k GROUP BY 1
