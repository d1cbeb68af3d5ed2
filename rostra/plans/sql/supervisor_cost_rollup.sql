SELECT leader AS employee_id, count(*) AS team_size,
       coalesce(sum(cost) FILTER (member = leader), 0)::DECIMAL(22, 2) AS own_cost,
       coalesce(sum(hours), 0)::DECIMAL(22, 2) AS team_hours,
       coalesce(sum(cost), 0)::DECIMAL(22, 2) AS team_cost
FROM ${supervision_pairs}
LEFT JOIN (
    SELECT employee_id AS member, sum(allocated_hours) AS hours, sum(cost) AS cost
    FROM ${priced_allocations}
    GROUP BY ALL
) USING (member)
GROUP BY leader
