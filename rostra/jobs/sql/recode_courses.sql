WITH applied AS (
    SELECT DISTINCT course_code AS old_code, new_course_code AS new_code
    FROM course_change
    WHERE kind = 'recode' AND length(new_course_code) <= 16
        AND course_code IN (SELECT course_code FROM course_layout_version)
        AND new_course_code NOT IN (SELECT course_code FROM course_layout_version)
    QUALIFY seq = min(seq) OVER (PARTITION BY course_code)
        AND seq = min(seq) OVER (PARTITION BY new_course_code)
)
SELECT *
FROM (
    SELECT 'course_layout_version', layout_version_id::VARCHAR, course_code
    FROM course_layout_version
    UNION ALL SELECT 'course_instance', instance_id, course_code FROM course_instance
) cells (table_name, row_key, old_code)
JOIN applied USING (old_code)
