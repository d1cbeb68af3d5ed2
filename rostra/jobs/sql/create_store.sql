SELECT * FROM (VALUES
    ('study_period', 4::BIGINT),
    ('job_title', (SELECT count(DISTINCT job_title) FROM employee)),
    ('person', (SELECT count(*) FROM employee)),
    ('department', (SELECT count(*) FROM department)),
    ('employee', (SELECT count(*) FROM employee)),
    ('employee_salary_history', (SELECT count(*) FROM employee_salary_history)),
    ('course_layout', (SELECT count(DISTINCT course_code) FROM course_layout_version)),
    ('course_layout_version', (SELECT count(*) FROM course_layout_version)),
    ('course_instance', (SELECT count(*) FROM course_instance)),
    ('teaching_activity', (SELECT count(*) FROM teaching_activity)),
    ('derived_activity_coeffs',
     (SELECT count(const_hours + hp_coeff + students_coeff) FROM teaching_activity)),
    ('planned_activity', (SELECT count(*) FROM planned_activity)),
    ('allocation', (SELECT count(*) FROM allocation)),
    ('allocation_rule', (SELECT count(*) FROM allocation_rule))
) counts (table_name, row_count)
