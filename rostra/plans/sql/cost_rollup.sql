SELECT CASE WHEN study_period IS NOT NULL THEN 'department_period'
            WHEN department_id IS NOT NULL AND study_year IS NOT NULL THEN 'department_year'
            WHEN department_id IS NOT NULL THEN 'department'
            WHEN study_year IS NOT NULL THEN 'year'
            ELSE 'total'
       END AS level,
       department_id, study_year, study_period, count(DISTINCT employee_id) AS employees,
       sum(allocated_hours)::DECIMAL(22, 2) AS total_hours, sum(cost)::DECIMAL(22, 2) AS total_cost
FROM ${departmental_allocations}
GROUP BY GROUPING SETS (ROLLUP (department_id, study_year, study_period), (study_year))
HAVING count(*) > 0
