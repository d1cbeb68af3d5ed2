SELECT employee_id, arg_max(salary_hour, version_no) AS current_pay
FROM employee_salary_history
GROUP BY employee_id
