SELECT *, total_cost::DOUBLE / nullif(sum(total_cost) OVER whole, 0) AS cost_share,
       row_number() OVER (whole ORDER BY total_cost DESC, department_id) = 1 AS is_lead
FROM (
    SELECT instance_id, department_id, sum(cost)::DECIMAL(22, 2) AS total_cost
    FROM ${departmental_allocations}
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY instance_id)
