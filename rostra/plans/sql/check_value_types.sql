SELECT table_name, seq, column_name,
       CASE WHEN length(cell) > longest THEN 'too_long'
            WHEN places IS NOT NULL AND number IS NULL THEN 'unreadable'
            WHEN places = 1 AND abs(round(number, 1)) >= 1000 THEN 'overflow'
            WHEN places = 2 AND abs(round(number, 2)) >= 100000000 THEN 'overflow'
       END AS problem
FROM ${feed_cells}
JOIN (VALUES
    ('personal_number', 32, NULL), ('instance_id', 32, NULL), ('course_instance_id', 32, NULL),
    ('job_title', 80, NULL), ('course_code', 16, NULL), ('new_course_code', 16, NULL),
    ('study_period', 2, NULL), ('salary_hour', NULL, 2), ('planned_hours', NULL, 2), ('hp', NULL, 1)
) declared (column_name, longest, places) USING (column_name)
LEFT JOIN ${typed_numbers} ON text = cell
WHERE cell IS NOT NULL AND problem IS NOT NULL
