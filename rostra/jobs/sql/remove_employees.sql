WITH counted AS (
    SELECT l.employee_id, l.employee_id IN (SELECT employee_id FROM employee) AS is_stored,
           (SELECT count(*) FROM allocation a WHERE a.employee_id = l.employee_id) AS works,
           (SELECT count(*) FROM ${priced_allocations} WHERE owner_employee_id = l.employee_id)
               AS pays,
           (SELECT count(*) FROM department WHERE manager_employee_id = l.employee_id) AS manages
    FROM (SELECT DISTINCT employee_id FROM staff_change WHERE kind = 'leave') l
    WHERE l.employee_id IS NOT NULL
), judged AS (
    SELECT employee_id,
           CASE WHEN NOT is_stored THEN 'unknown'
                WHEN works > 0 THEN 'has_allocations'
                WHEN pays > 0 THEN 'salary_in_use'
                WHEN manages > 0 THEN 'manager'
                ELSE 'deleted'
           END AS outcome,
           if(is_stored, coalesce(nullif(works, 0), nullif(pays, 0), manages), 0) AS blocking_rows
    FROM counted
), staying AS (
    SELECT * FROM employee
    WHERE employee_id NOT IN (SELECT employee_id FROM judged WHERE outcome = 'deleted')
)
SELECT j.*,
       (SELECT count(*) FROM employee_salary_history s
        WHERE s.employee_id = j.employee_id AND j.outcome = 'deleted') AS salary_versions_deleted,
       (SELECT count(*) FROM staying s
        WHERE s.supervisor_id = j.employee_id AND j.outcome = 'deleted') AS links_cleared
FROM judged j
