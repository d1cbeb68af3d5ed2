WITH links (table_name, column_name, row_key, missing_value, found) AS (
    SELECT 'department', 'manager_employee_id', department_id::VARCHAR,
           manager_employee_id::VARCHAR,
           manager_employee_id IN (SELECT employee_id FROM employee)
    FROM department
    UNION ALL
    SELECT 'employee', 'supervisor_id', employee_id::VARCHAR, supervisor_id::VARCHAR,
           supervisor_id IN (SELECT employee_id FROM employee)
    FROM employee
    UNION ALL
    SELECT 'employee', 'department_id', employee_id::VARCHAR, department_id::VARCHAR,
           department_id IN (SELECT department_id FROM department)
    FROM employee
    UNION ALL
    SELECT 'employee_salary_history', 'employee_id', salary_version_id::VARCHAR,
           employee_id::VARCHAR,
           employee_id IN (SELECT employee_id FROM employee)
    FROM employee_salary_history
    UNION ALL
    SELECT 'course_instance', 'course_code', instance_id, course_code,
           course_code IN (SELECT course_code FROM course_layout_version)
    FROM course_instance
    UNION ALL
    SELECT 'course_instance', 'layout_version_no', instance_id, layout_version_no::VARCHAR,
           instance_id IN (SELECT instance_id FROM ${instance_header})
    FROM course_instance
    UNION ALL
    SELECT 'course_instance', 'study_period', instance_id, study_period,
           study_period IN ('P1', 'P2', 'P3', 'P4')
    FROM course_instance
    UNION ALL
    SELECT 'planned_activity', 'course_instance_id', planned_activity_id::VARCHAR,
           course_instance_id,
           course_instance_id IN (SELECT instance_id FROM course_instance)
    FROM planned_activity
    UNION ALL
    SELECT 'planned_activity', 'activity_id', planned_activity_id::VARCHAR, activity_id::VARCHAR,
           activity_id IN (SELECT activity_id FROM teaching_activity)
    FROM planned_activity
    UNION ALL
    SELECT 'allocation', 'employee_id', allocation_id::VARCHAR, employee_id::VARCHAR,
           employee_id IN (SELECT employee_id FROM employee)
    FROM allocation
    UNION ALL
    SELECT 'allocation', 'course_instance_id', allocation_id::VARCHAR, course_instance_id,
           course_instance_id IN (SELECT instance_id FROM course_instance)
    FROM allocation
    UNION ALL
    SELECT 'allocation', 'activity_id', allocation_id::VARCHAR, activity_id::VARCHAR,
           activity_id IN (SELECT activity_id FROM teaching_activity)
    FROM allocation
    UNION ALL
    SELECT 'allocation', 'salary_version_id', allocation_id::VARCHAR, salary_version_id::VARCHAR,
           salary_version_id IN (SELECT salary_version_id FROM employee_salary_history)
    FROM allocation
)
SELECT table_name, column_name, row_key, missing_value
FROM links
WHERE missing_value IS NOT NULL AND NOT found
