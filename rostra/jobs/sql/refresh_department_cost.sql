SELECT department_id, study_year, study_period, total_cost AS cost_before,
       coalesce(added, 0) AS added_allocations,
       (coalesce(total_cost, 0) + coalesce(added_cost, 0))::DECIMAL(22, 2) AS cost_after
FROM ${report_department_cost}
FULL JOIN (
    SELECT department_id, study_year, study_period, count(*) AS added,
           sum(round(hours * salary_hour, 2)) AS added_cost
    FROM ${request_verdicts}
    JOIN employee USING (employee_id)
    JOIN department USING (department_id)
    WHERE NOT by_batch AND outcome = 'inserted'
    GROUP BY ALL
) USING (department_id, study_year, study_period)
