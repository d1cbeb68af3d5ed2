WITH checked AS (
    SELECT 'staff_change' AS table_name, seq::VARCHAR AS row_key, pay AS salary_hour
    FROM ${staff_rows}
    UNION BY NAME
    SELECT 'course_change' AS table_name, seq::VARCHAR AS row_key, credits AS hp, min_students,
           max_students, study_year, num_students, hours AS planned_hours
    FROM ${course_rows}
    UNION BY NAME
    SELECT 'course_layout_version' AS table_name, layout_version_id::VARCHAR AS row_key, *
    FROM course_layout_version
    UNION BY NAME
    SELECT 'course_instance' AS table_name, instance_id AS row_key, * FROM course_instance
    UNION BY NAME
    SELECT 'teaching_activity' AS table_name, activity_id::VARCHAR AS row_key, factor
    FROM teaching_activity
    UNION BY NAME
    SELECT 'planned_activity' AS table_name, planned_activity_id::VARCHAR AS row_key, planned_hours
    FROM planned_activity
    UNION BY NAME
    SELECT 'employee_salary_history' AS table_name, salary_version_id::VARCHAR AS row_key,
           salary_hour
    FROM employee_salary_history
    UNION BY NAME
    SELECT 'allocation' AS table_name, allocation_id::VARCHAR AS row_key, allocated_hours
    FROM allocation
    UNION BY NAME
    SELECT 'allocation_rule' AS table_name, max_instances_per_period::VARCHAR AS row_key, *
    FROM allocation_rule
), tested AS (
    SELECT table_name, row_key, hp > 0 AS hp, min_students >= 0 AS min_students,
           c.max_students >= c.min_students AS max_students,
           study_year BETWEEN 2000 AND 2100 AS study_year, num_students >= 0 AS num_students,
           factor > 0 AS factor, planned_hours >= 0 AS planned_hours,
           salary_hour > 0 AS salary_hour, allocated_hours >= 0 AS allocated_hours,
           max_instances_per_period >= 1 AS max_instances_per_period
    FROM checked c
)
SELECT table_name, row_key, rule
FROM tested UNPIVOT (holds FOR rule IN (COLUMNS(* EXCLUDE (table_name, row_key))))
WHERE NOT holds
