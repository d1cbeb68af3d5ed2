WITH staff AS (SELECT DISTINCT * FROM staff_change),
courses AS (SELECT DISTINCT * FROM course_change LEFT JOIN teaching_activity USING (activity_name)),
requests AS (
    SELECT DISTINCT * FROM allocation_request JOIN teaching_activity USING (activity_name)
),
held (key_name, key_value, is_stored) AS (
    SELECT 'department', department_name, true FROM department
    UNION ALL SELECT 'department', department_name, false FROM staff WHERE kind = 'department'
    UNION ALL SELECT 'personal_number', personal_number, true FROM employee
    UNION ALL SELECT 'personal_number', personal_number, false FROM staff WHERE kind = 'hire'
    UNION ALL SELECT 'email', email, true FROM employee
    UNION ALL SELECT 'email', email, false FROM staff WHERE kind = 'hire'
    UNION ALL SELECT 'salary', employee_id || '|' || version_no, true FROM employee_salary_history
    UNION ALL SELECT 'salary', employee_id || '|' || version_no, false FROM staff
              WHERE kind = 'salary'
    UNION ALL SELECT 'layout', course_code || '|' || version_no, true FROM course_layout_version
    UNION ALL SELECT 'layout', course_code || '|' || version_no, false FROM courses
              WHERE kind = 'layout'
    UNION ALL SELECT 'instance', instance_id, true FROM course_instance
    UNION ALL SELECT 'instance', instance_id, false FROM courses WHERE kind = 'instance'
    UNION ALL SELECT 'plan', course_instance_id || '|' || activity_id, true FROM planned_activity
    UNION ALL SELECT 'plan', instance_id || '|' || activity_id, false
              FROM courses WHERE kind = 'plan'
    UNION ALL SELECT 'allocation', employee_id || '|' || course_instance_id || '|' || activity_id,
                     true
              FROM allocation
    UNION ALL SELECT 'allocation', employee_id || '|' || course_instance_id || '|' || activity_id,
                     false
              FROM requests WHERE kind IN ('share', 'derived')
)
SELECT key_name, key_value, count(*) FILTER (is_stored) AS stored_rows,
       count(*) FILTER (NOT is_stored) AS incoming_rows
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
