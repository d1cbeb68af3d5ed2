SELECT a.*, s.employee_id AS owner_employee_id, s.version_no, s.salary_hour,
       round(a.allocated_hours::DECIMAL(20, 2) * s.salary_hour, 2) AS cost
FROM allocation a
JOIN employee_salary_history s USING (salary_version_id)
