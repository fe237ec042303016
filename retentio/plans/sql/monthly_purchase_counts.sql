SELECT purchase_month, CAST(count(*) AS BIGINT) AS purchases FROM ({shop_purchase_months}) GROUP BY 1 ORDER BY 1
