-- Every employee with themselves and with everyone above them.
WITH RECURSIVE above (member, leader) AS (
    SELECT employee_id, employee_id FROM employee
    UNION
    SELECT member, boss.employee_id
    FROM above
    JOIN employee e ON e.employee_id = leader
    JOIN employee boss ON boss.employee_id = e.supervisor_id
)
SELECT * FROM above
