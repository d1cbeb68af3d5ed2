SELECT course_instance_id AS instance_id, sum(cost)::DECIMAL(22, 2) AS total_cost
FROM ${priced_allocations}
WHERE course_instance_id IN (SELECT instance_id FROM course_instance)
GROUP BY ALL
