WITH employees AS (
    SELECT * FROM employee WHERE department_id IN (SELECT department_id FROM department)
), salaries AS (
    SELECT * FROM employee_salary_history WHERE employee_id IN (SELECT employee_id FROM employees)
), instances AS (
    SELECT * FROM course_instance i SEMI JOIN course_layout_version v
        ON i.course_code = v.course_code AND i.layout_version_no = v.version_no
    WHERE study_period IN ('P1', 'P2', 'P3', 'P4')
), parents(kind, id, remains) AS (
    SELECT 'department', department_id::VARCHAR, true FROM department
    UNION SELECT 'employee', employee_id::VARCHAR, employee_id IN (SELECT employee_id FROM employees)
        FROM employee
    UNION SELECT 'salary', salary_version_id::VARCHAR,
        salary_version_id IN (SELECT salary_version_id FROM salaries) FROM employee_salary_history
    UNION SELECT 'course', course_code, true FROM course_layout_version
    UNION SELECT 'layout', version_no || ' ' || course_code, true FROM course_layout_version
    UNION SELECT 'period', unnest(['P1', 'P2', 'P3', 'P4']), true
    UNION SELECT 'instance', instance_id, instance_id IN (SELECT instance_id FROM instances)
        FROM course_instance
    UNION SELECT 'activity', activity_id::VARCHAR, true FROM teaching_activity
), links(table_name, row_key, action, named) AS (
    SELECT 'employee', employee_id::VARCHAR, 'removed',
        [['department_id', 'department', department_id::VARCHAR]] FROM employee
    UNION ALL SELECT 'employee_salary_history', salary_version_id::VARCHAR, 'removed',
        [['employee_id', 'employee', employee_id::VARCHAR]] FROM employee_salary_history
    UNION ALL SELECT 'course_instance', instance_id, 'removed',
        [['course_code', 'course', course_code],
         ['layout_version_no', 'layout', layout_version_no || ' ' || course_code],
         ['study_period', 'period', study_period]] FROM course_instance
    UNION ALL SELECT 'planned_activity', planned_activity_id::VARCHAR, 'removed',
        [['course_instance_id', 'instance', course_instance_id],
         ['activity_id', 'activity', activity_id::VARCHAR]] FROM planned_activity
    UNION ALL SELECT 'allocation', allocation_id::VARCHAR, 'removed',
        [['employee_id', 'employee', employee_id::VARCHAR],
         ['course_instance_id', 'instance', course_instance_id],
         ['activity_id', 'activity', activity_id::VARCHAR],
         ['salary_version_id', 'salary', salary_version_id::VARCHAR]] FROM allocation
    UNION ALL SELECT 'employee', employee_id::VARCHAR, 'cleared',
        [['supervisor_id', 'employee', supervisor_id::VARCHAR]] FROM employees
    UNION ALL SELECT 'department', department_id::VARCHAR, 'cleared',
        [['manager_employee_id', 'employee', manager_employee_id::VARCHAR]] FROM department
)
SELECT table_name, row_key, action, arg_min(link[1], place) AS column_name,
    arg_min(if(remains IS NULL, 'unknown_parent', 'removed_parent'), place) AS cause
FROM (SELECT *, unnest(named) AS link, generate_subscripts(named, 1) AS place FROM links)
LEFT JOIN parents ON kind = link[2] AND id = link[3]
WHERE link[3] IS NOT NULL AND remains IS NOT TRUE
GROUP BY table_name, row_key, action
