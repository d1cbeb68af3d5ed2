SELECT employee_id, study_year, study_period, salary_version_id, version_no, salary_hour,
       sum(allocated_hours)::DECIMAL(22, 2) AS total_hours,
       sum(cost)::DECIMAL(22, 2) AS total_cost,
       count(*) OVER (PARTITION BY employee_id, study_year, study_period) AS versions_in_period
FROM ${priced_allocations}
JOIN course_instance ON instance_id = course_instance_id
GROUP BY employee_id, study_year, study_period, salary_version_id, version_no, salary_hour
