WITH checked AS (
    SELECT seq, d.department_id, c.employee_id,
           CASE WHEN d.department_id IS NULL THEN 'unknown_department'
                WHEN c.employee_id IS NOT NULL AND e.employee_id IS NULL THEN 'unknown_employee'
                WHEN e.department_id <> d.department_id THEN 'other_department'
                WHEN EXISTS (
                    SELECT 1 FROM department o
                    WHERE o.manager_employee_id = c.employee_id
                        AND o.department_id <> d.department_id
                ) THEN 'already_manager'
           END AS refusal
    FROM (SELECT DISTINCT * FROM staff_change WHERE kind = 'appoint') c
    LEFT JOIN department d USING (department_name)
    LEFT JOIN employee e ON e.employee_id = c.employee_id
)
SELECT seq, department_id, employee_id,
       coalesce(
           refusal,
           if(seq = max(seq) OVER (PARTITION BY department_id, refusal), 'applied', 'superseded')
       ) AS outcome
FROM checked
