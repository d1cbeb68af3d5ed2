SELECT department_id, study_year, study_period, count(*) AS requests,
       sum(hours)::DECIMAL(22, 2) AS total_hours,
       sum(round(hours * salary_hour, 2))::DECIMAL(22, 2) AS total_cost
FROM ${drafted_requests}
JOIN employee USING (employee_id)
JOIN course_instance ON instance_id = course_instance_id
WHERE kind = 'share' AND salary_version_id IS NOT NULL AND hours BETWEEN 0 AND 99999999.99
GROUP BY ALL
