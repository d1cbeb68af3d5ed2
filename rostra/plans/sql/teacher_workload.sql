SELECT employee_id, study_year, study_period, department_id, coalesce(n, 0) AS instances,
       coalesce(hours, 0)::DECIMAL(22, 2) AS total_hours,
       greatest(${workload_limit} - instances, 0) AS free_places
FROM (SELECT * FROM employee, (SELECT DISTINCT study_year, study_period FROM course_instance))
LEFT JOIN ${term_loads} USING (employee_id, study_year, study_period)
