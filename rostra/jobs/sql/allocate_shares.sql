SELECT seq, employee_id, course_instance_id, activity_id, salary_version_id,
       hours AS allocated_hours
FROM ${drafted_requests}
WHERE kind = 'share' AND hours IS NOT NULL
