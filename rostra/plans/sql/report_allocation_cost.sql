SELECT allocation_id, employee_id, course_instance_id, activity_id, salary_hour,
       cost::DECIMAL(12, 2) AS cost
FROM ${priced_allocations}
