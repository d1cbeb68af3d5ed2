SELECT CASE WHEN cost IS NULL THEN 'unknown_salary'
            WHEN instance_id IS NULL THEN 'unknown_instance'
            WHEN e.employee_id IS NULL THEN 'unknown_employee'
            WHEN department_name IS NULL THEN 'unknown_department'
            ELSE 'reported'
       END AS fate,
       count(*) AS allocations, sum(a.allocated_hours)::DECIMAL(22, 2) AS total_hours,
       sum(cost)::DECIMAL(22, 2) AS total_cost
FROM allocation a
LEFT JOIN ${priced_allocations} USING (allocation_id)
LEFT JOIN course_instance ON instance_id = a.course_instance_id
LEFT JOIN employee e ON e.employee_id = a.employee_id
LEFT JOIN department USING (department_id)
GROUP BY fate
