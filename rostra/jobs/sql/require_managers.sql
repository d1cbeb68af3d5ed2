SELECT d.*,
       CASE WHEN manager_employee_id IS NULL THEN 'missing'
            WHEN e.employee_id IS NULL THEN 'unknown'
            ELSE 'other_department'
       END AS problem,
       e.department_id AS manager_department_id
FROM department d
LEFT JOIN employee e ON e.employee_id = manager_employee_id
WHERE e.department_id IS DISTINCT FROM d.department_id
