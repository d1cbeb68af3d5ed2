WITH totals AS ${report_department_cost}
SELECT t.department_id, t.study_year, t.study_period, t.total_cost,
       sum(t.total_cost) OVER (PARTITION BY t.department_id, t.study_year ORDER BY t.study_period)
           ::DECIMAL(22, 2) AS year_to_date_cost,
       p.total_cost AS previous_year_cost,
       (t.total_cost - p.total_cost)::DOUBLE / nullif(p.total_cost, 0) AS growth
FROM totals t
LEFT JOIN totals p ON p.department_id = t.department_id
    AND p.study_period = t.study_period AND p.study_year = t.study_year - 1
