SELECT p.*, department_id, department_name, instance_id, study_year, study_period
FROM ${priced_allocations} p
JOIN course_instance ON instance_id = course_instance_id
JOIN employee USING (employee_id)
JOIN department USING (department_id)
