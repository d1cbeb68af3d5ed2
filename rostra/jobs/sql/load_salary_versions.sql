SELECT seq, outcome,
       CASE WHEN outcome = 'inserted' THEN row_number() OVER (PARTITION BY outcome ORDER BY seq)
           + (SELECT coalesce(max(salary_version_id), 0) FROM employee_salary_history)
       END AS salary_version_id,
       CASE WHEN outcome = 'inserted' THEN pay END::DECIMAL(10, 2) AS salary_hour
FROM ${salary_verdicts}
