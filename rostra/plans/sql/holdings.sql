SELECT employee_id, instance_id, study_year, study_period, min(allocation_id) AS since,
       count(*) AS allocations, sum(allocated_hours) AS hours
FROM allocation
JOIN course_instance ON instance_id = course_instance_id
GROUP BY ALL
