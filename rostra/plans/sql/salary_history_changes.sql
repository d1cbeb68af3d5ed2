SELECT s.*,
       lag(salary_hour) OVER versions AS previous_salary_hour,
       (salary_hour - previous_salary_hour)::DOUBLE / nullif(previous_salary_hour, 0)
           AS change_ratio,
       lead(version_no) OVER versions IS NULL AS is_current,
       (SELECT count(*) FROM allocation a WHERE a.salary_version_id = s.salary_version_id)
           AS allocations
FROM employee_salary_history s
WINDOW versions AS (PARTITION BY employee_id ORDER BY version_no)
