SELECT employee_id, max(version_no) AS version_no,
       arg_max(salary_hour, version_no)::DECIMAL(10, 2) AS salary_hour, count(*) AS versions
FROM (
    SELECT employee_id, version_no, salary_hour FROM employee_salary_history
    UNION ALL SELECT employee_id, version_no, pay FROM ${salary_verdicts} WHERE outcome = 'inserted'
)
WHERE employee_id IN (SELECT employee_id FROM employee)
GROUP BY employee_id
