WITH f AS (
  SELECT statement_id, bool_or(side = 'before') AS b, bool_or(side = 'after') AS a
  FROM audit_changes GROUP BY statement_id
)
SELECT s.statement_id, s.login_user, CAST(s.issued_at AS DATE) AS change_date,
       CASE WHEN f.b AND f.a THEN 'Update' WHEN f.a THEN 'Insert' WHEN f.b THEN 'Delete' END AS action
FROM audit_statements s LEFT JOIN f ON f.statement_id = s.statement_id
