SELECT table_name, seq, column_name
FROM ${feed_cells}
JOIN (VALUES
    ('staff_change', 'department', ['department_name']),
    ('staff_change', 'hire', ['personal_number', 'first_name', 'last_name', 'email', 'phone_number',
                              'address', 'department_name', 'job_title', 'skill_set']),
    ('staff_change', 'salary', ['employee_id', 'version_no', 'salary_hour']),
    ('course_change', 'layout', ['course_code', 'course_name', 'version_no', 'hp', 'min_students',
                                 'max_students']),
    ('course_change', 'instance', ['instance_id', 'course_code', 'version_no', 'study_year',
                                   'study_period', 'num_students']),
    ('course_change', 'plan', ['instance_id', 'activity_name', 'planned_hours']),
    ('allocation_request', 'share', ['employee_id', 'course_instance_id', 'activity_name',
                                     'salary_version_no', 'hours_share']),
    ('allocation_request', 'derived', ['employee_id', 'course_instance_id', 'activity_name',
                                       'salary_version_no'])
) required (table_name, kind, needed) USING (table_name, kind)
WHERE cell IS NULL AND list_contains(needed, column_name)
