WITH moves AS (
    SELECT employee_id, arg_max(department_id, seq) AS new_department_id
    FROM staff_change
    JOIN department USING (department_name)
    WHERE kind = 'transfer'
    GROUP BY ALL
), costs AS (
    SELECT department_id AS old_id, coalesce(new_department_id, department_id) AS new_id,
           study_year, study_period, cost
    FROM ${priced_allocations}
    JOIN course_instance ON instance_id = course_instance_id
    JOIN employee USING (employee_id)
    LEFT JOIN moves USING (employee_id)
)
SELECT department_id, study_year, study_period,
       coalesce(old_cost, 0)::DECIMAL(22, 2) AS cost_before,
       coalesce(new_cost, 0)::DECIMAL(22, 2) AS cost_after
FROM (
    SELECT old_id AS department_id, study_year, study_period, sum(cost) AS old_cost
    FROM costs GROUP BY ALL
) FULL JOIN (
    SELECT new_id AS department_id, study_year, study_period, sum(cost) AS new_cost
    FROM costs GROUP BY ALL
) USING (department_id, study_year, study_period)
WHERE cost_before <> cost_after AND department_id IN (SELECT department_id FROM department)
