SELECT allocation_id, employee_id, owner_employee_id, cost::DECIMAL(22, 2) AS cost,
       (allocated_hours::DECIMAL(20, 2) * current_pay)::DECIMAL(22, 2) AS own_latest_cost
FROM ${priced_allocations}
LEFT JOIN ${current_pay} USING (employee_id)
WHERE owner_employee_id <> employee_id
