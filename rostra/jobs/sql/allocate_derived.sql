SELECT seq, employee_id, course_instance_id, activity_id, salary_version_id,
       hours::DECIMAL(12, 2) AS allocated_hours
FROM ${drafted_requests}
WHERE kind = 'derived' AND hours IS NOT NULL
