SELECT department_id, department_name, study_year, study_period,
       sum(cost)::DECIMAL(22, 2) AS total_cost
FROM ${departmental_allocations}
GROUP BY ALL
