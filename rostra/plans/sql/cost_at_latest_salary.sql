SELECT course_instance_id AS instance_id,
       sum(cost)::DECIMAL(22, 2) AS pinned_cost,
       sum(round(allocated_hours::DECIMAL(20, 2) * coalesce(current_pay, salary_hour), 2))
           ::DECIMAL(22, 2) AS latest_cost,
       (latest_cost - pinned_cost)::DECIMAL(22, 2) AS difference,
       count(*) FILTER (current_pay <> salary_hour) AS repriced_allocations
FROM ${priced_allocations}
LEFT JOIN ${current_pay} USING (employee_id)
WHERE course_instance_id IN (SELECT instance_id FROM course_instance)
GROUP BY course_instance_id
