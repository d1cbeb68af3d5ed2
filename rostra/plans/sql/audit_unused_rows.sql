SELECT table_name, id::VARCHAR AS row_key
FROM (
    SELECT 'department', department_id FROM department ANTI JOIN employee USING (department_id)
    UNION ALL
    SELECT 'employee', employee_id FROM (
        SELECT employee_id FROM employee
        EXCEPT SELECT employee_id FROM allocation
        EXCEPT SELECT owner_employee_id FROM ${priced_allocations}
        EXCEPT SELECT manager_employee_id FROM department
    )
    UNION ALL
    SELECT 'employee_salary_history', salary_version_id
    FROM employee_salary_history ANTI JOIN allocation USING (salary_version_id)
    UNION ALL
    SELECT 'course_layout_version', layout_version_id
    FROM course_layout_version v
    ANTI JOIN course_instance i ON i.course_code = v.course_code AND layout_version_no = version_no
    UNION ALL
    SELECT 'teaching_activity', activity_id
    FROM teaching_activity
    ANTI JOIN planned_activity USING (activity_id)
    ANTI JOIN allocation USING (activity_id)
) unused (table_name, id)
