SELECT unique_id, CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month
FROM (SELECT DISTINCT a.unique_id, o.purchase_date FROM accounts a JOIN purchases o ON a.id = o.customer_id)
