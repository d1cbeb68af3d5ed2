WITH numbers AS ${typed_numbers}
SELECT DISTINCT c.*, round(p.number, 1) AS credits, round(h.number, 2) AS hours
FROM course_change c
LEFT JOIN numbers p ON p.text = c.hp
LEFT JOIN numbers h ON h.text = c.planned_hours
