SELECT employee_id, instance_id, first_name || ' ' || last_name AS teacher_name, job_title,
       course_code, study_year, study_period,
       list({activity_name: activity_name, hours: allocated_hours} ORDER BY activity_name)
           AS activities,
       sum(allocated_hours)::DECIMAL(22, 2) AS total_hours
FROM allocation
JOIN employee USING (employee_id)
JOIN teaching_activity USING (activity_id)
JOIN course_instance ON instance_id = course_instance_id
GROUP BY ALL
