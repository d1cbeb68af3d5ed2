SELECT department_name, department_id,
    CASE WHEN department_id IS NULL THEN 'unknown'
        WHEN count(employee_id) > 0 THEN 'has_staff' ELSE 'deleted' END AS outcome,
    count(employee_id) AS blocking_employees, min(employee_id) AS first_blocker
FROM (SELECT DISTINCT department_name FROM registry_change WHERE kind = 'close')
LEFT JOIN department USING (department_name)
LEFT JOIN employee USING (department_id)
WHERE department_name IS NOT NULL
GROUP BY department_name, department_id
