SELECT *,
       total_hours::DOUBLE / nullif(sum(total_hours) OVER (PARTITION BY job_title, study_year), 0)
           AS hours_share
FROM (
    SELECT job_title, study_year, activity_name, count(DISTINCT employee_id) AS employees,
           sum(allocated_hours)::DECIMAL(22, 2) AS total_hours
    FROM allocation
    JOIN employee USING (employee_id)
    JOIN teaching_activity USING (activity_id)
    JOIN course_instance ON instance_id = course_instance_id
    GROUP BY ALL
)
