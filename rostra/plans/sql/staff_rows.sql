SELECT DISTINCT c.*, round(n.number, 2) AS pay
FROM staff_change c
LEFT JOIN ${typed_numbers} n ON n.text = c.salary_hour
