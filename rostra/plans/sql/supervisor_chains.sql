SELECT member AS employee_id,
       CASE WHEN bool_or(e.supervisor_id IS NULL) THEN 'rooted'
            WHEN bool_or(boss.employee_id IS NULL) THEN 'broken'
            WHEN bool_or(e.supervisor_id = member) THEN 'in_loop'
            ELSE 'below_loop'
       END AS status,
       min(leader) FILTER (boss.employee_id IS NULL) AS top_employee_id,
       CASE WHEN top_employee_id IS NOT NULL THEN count(*) - 1 END::INTEGER AS depth
FROM ${supervision_pairs}
JOIN employee e ON e.employee_id = leader
LEFT JOIN employee boss ON boss.employee_id = e.supervisor_id
GROUP BY member
