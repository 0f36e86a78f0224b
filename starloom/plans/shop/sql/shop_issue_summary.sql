WITH counts AS (
    SELECT table_name AS of_table, issue_type AS of_type, count(*) FILTER (action = 'corrected') AS corrected,
           count(*) FILTER (action = 'removed') AS removed, count(*) AS issues
    FROM shop_issues
    GROUP BY CUBE (table_name, issue_type)
)
SELECT coalesce(of_table, 'all') AS table_name, coalesce(of_type, 'all') AS issue_type, corrected, removed, issues,
       CASE WHEN of_table IS NULL AND of_type IS NOT NULL THEN (
           SELECT count(*) + 1 FROM counts o WHERE o.of_table IS NULL AND o.of_type IS NOT NULL AND o.issues > c.issues
       ) END::INT AS type_rank
FROM counts c
