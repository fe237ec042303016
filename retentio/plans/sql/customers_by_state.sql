SELECT a.* FROM accounts a
WHERE a.location_id IN (SELECT location_id FROM locations WHERE lower(rtrim(state)) = lower(rtrim('Águas Claras do Sul')))
