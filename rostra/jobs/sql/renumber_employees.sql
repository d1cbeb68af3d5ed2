WITH applied AS (
    SELECT DISTINCT employee_id AS old_id, new_employee_id AS new_id
    FROM staff_change
    WHERE kind = 'renumber' AND employee_id IN (SELECT employee_id FROM employee)
        AND new_employee_id NOT IN (SELECT employee_id FROM employee)
    QUALIFY seq = min(seq) OVER (PARTITION BY employee_id)
        AND seq = min(seq) OVER (PARTITION BY new_employee_id)
)
SELECT *
FROM (
    SELECT 'employee', 'employee_id', employee_id, employee_id FROM employee
    UNION ALL SELECT 'employee', 'supervisor_id', employee_id, supervisor_id FROM employee
    UNION ALL
    SELECT 'department', 'manager_employee_id', department_id, manager_employee_id FROM department
    UNION ALL
    SELECT 'employee_salary_history', 'employee_id', salary_version_id, employee_id
    FROM employee_salary_history
    UNION ALL SELECT 'allocation', 'employee_id', allocation_id, employee_id FROM allocation
) cells (table_name, column_name, row_id, old_id)
JOIN applied USING (old_id)
