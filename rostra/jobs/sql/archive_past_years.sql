WITH RECURSIVE past AS (
    SELECT * FROM course_instance WHERE study_year < 2023
), past_work AS (
    SELECT * FROM allocation WHERE course_instance_id IN (SELECT instance_id FROM past)
), pay AS (
    SELECT * FROM employee_salary_history SEMI JOIN past_work USING (salary_version_id)
), reached(employee_id) AS (
    (SELECT employee_id FROM past_work UNION SELECT employee_id FROM pay)
    UNION
    SELECT unnest([supervisor_id, manager_employee_id])
    FROM reached JOIN employee USING (employee_id) LEFT JOIN department USING (department_id)
), staff AS (
    SELECT * FROM employee SEMI JOIN reached USING (employee_id)
)
SELECT 'course_instance' AS table_name, instance_id AS row_key, 'moved' AS action FROM past
UNION ALL SELECT 'planned_activity', planned_activity_id::VARCHAR, 'moved' FROM planned_activity
    WHERE course_instance_id IN (SELECT instance_id FROM past)
UNION ALL SELECT 'allocation', allocation_id::VARCHAR, 'moved' FROM past_work
UNION ALL SELECT 'course_layout_version', layout_version_id::VARCHAR, 'copied'
    FROM course_layout_version v
    SEMI JOIN past p ON p.course_code = v.course_code AND p.layout_version_no = v.version_no
UNION ALL SELECT 'employee_salary_history', salary_version_id::VARCHAR, 'copied' FROM pay
UNION ALL SELECT 'employee', employee_id::VARCHAR, 'copied' FROM staff
UNION ALL SELECT 'department', department_id::VARCHAR, 'copied'
    FROM department SEMI JOIN staff USING (department_id)
UNION ALL SELECT 'teaching_activity', activity_id::VARCHAR, 'copied' FROM teaching_activity
