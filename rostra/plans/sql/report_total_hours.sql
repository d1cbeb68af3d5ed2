SELECT instance_id, course_code, course_name, study_year, study_period, total_effective_hours
FROM ${instance_header}
JOIN (
    SELECT course_instance_id AS instance_id,
           sum(effective_hours)::DECIMAL(12, 2) AS total_effective_hours
    FROM ${report_activity_hours}
    GROUP BY ALL
) USING (instance_id)
