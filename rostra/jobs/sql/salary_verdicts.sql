WITH checked AS (
    SELECT seq, employee_id, version_no, pay,
           CASE WHEN employee_id IS NULL OR version_no IS NULL
                    OR NOT coalesce(pay BETWEEN 0.01 AND 99999999.99, false) THEN 'invalid'
                WHEN employee_id NOT IN (SELECT employee_id FROM employee) THEN 'unknown_employee'
                WHEN salary_version_id IS NOT NULL THEN 'duplicate'
           END AS refusal
    FROM ${staff_rows}
    LEFT JOIN employee_salary_history USING (employee_id, version_no)
    WHERE kind = 'salary'
)
SELECT *,
       coalesce(
           refusal,
           if(seq = min(seq) OVER (PARTITION BY employee_id, version_no, refusal),
              'inserted', 'duplicate')
       ) AS outcome
FROM checked
