WITH judged AS (
    SELECT seq, department_name,
           CASE WHEN department_name IS NULL THEN 'invalid'
                WHEN department_id IS NOT NULL
                    OR seq > min(seq) OVER (PARTITION BY department_name) THEN 'skipped'
                ELSE 'inserted'
           END AS outcome
    FROM (SELECT DISTINCT * FROM staff_change WHERE kind = 'department')
    LEFT JOIN department USING (department_name)
)
SELECT *,
       CASE WHEN outcome = 'inserted' THEN (SELECT coalesce(max(department_id), 0) FROM department)
           + row_number() OVER (PARTITION BY outcome ORDER BY seq)
       END AS department_id
FROM judged
