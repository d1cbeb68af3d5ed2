WITH rate AS (
    SELECT ((2 * (sum(current_pay) * 100)::HUGEINT + count(*)) // (2 * nullif(count(*), 0)))
               ::DECIMAL(12, 0) * 0.01
    FROM ${current_pay}
)
SELECT instance_id, coalesce(total_effective_hours, 0)::DECIMAL(22, 2) AS total_hours,
       (total_hours * rate)::DECIMAL(22, 2) AS budget_cost,
       coalesce(total_cost, 0)::DECIMAL(22, 2) AS actual_cost,
       (actual_cost - budget_cost)::DECIMAL(22, 2) AS overrun
FROM (SELECT instance_id, (SELECT * FROM rate) AS rate FROM ${instance_header})
LEFT JOIN ${report_total_hours} USING (instance_id)
LEFT JOIN ${cost_by_instance} USING (instance_id)
