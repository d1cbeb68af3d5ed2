-- Every cell of the three feeds as text, once per seq.
WITH feeds AS (
    SELECT 'staff_change' AS table_name, * FROM staff_change
    UNION BY NAME SELECT 'course_change' AS table_name, * FROM course_change
    UNION BY NAME SELECT 'allocation_request' AS table_name, * FROM allocation_request
)
SELECT table_name, seq::BIGINT AS seq, kind, column_name, cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM feeds)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, seq, kind))))
