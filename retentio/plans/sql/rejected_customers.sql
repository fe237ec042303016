WITH first AS (
  SELECT id, min(seq) AS seq FROM signups WHERE id IS NOT NULL GROUP BY id
),
added AS (SELECT f.seq FROM first f WHERE f.id NOT IN (SELECT id FROM accounts))
SELECT s.seq, s.id, CASE WHEN s.id IS NULL THEN 'Missing id' ELSE 'Customer Already Exists' END AS reason
FROM signups s WHERE s.seq NOT IN (SELECT seq FROM added)
