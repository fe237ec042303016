WITH first AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM signups WHERE id IS NOT NULL
)
SELECT id, unique_id, gender, age, location_id, created_at FROM accounts
UNION ALL
SELECT id, unique_id, gender, age, location_id, signed_at AS created_at
FROM first WHERE rn = 1 AND id NOT IN (SELECT id FROM accounts)
