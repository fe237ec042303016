SELECT *, CASE WHEN rfm_score >= 10 THEN 'High' WHEN rfm_score >= 6 THEN 'Medium' ELSE 'Low' END AS rfm_level
FROM ({retail_rfm_quartiles})
