WITH checked AS (
    SELECT c.*,
           CASE WHEN NOT coalesce(
                    length(course_code) <= 16 AND c.course_name IS NOT NULL
                    AND version_no IS NOT NULL
                    AND credits BETWEEN 0.1 AND 999.9
                    AND c.min_students BETWEEN 0 AND c.max_students,
                    false) THEN 'invalid'
                WHEN layout_version_id IS NOT NULL THEN 'skipped'
           END AS refusal
    FROM ${course_rows} c
    LEFT JOIN course_layout_version USING (course_code, version_no)
    WHERE kind = 'layout'
), inserted AS (
    SELECT seq, course_code, course_name, credits,
           (SELECT coalesce(max(layout_version_id), 0) FROM course_layout_version)
               + row_number() OVER (ORDER BY seq) AS layout_version_id
    FROM checked
    WHERE seq IN (SELECT min(seq) FROM checked WHERE refusal IS NULL
                  GROUP BY course_code, version_no)
), names AS (
    SELECT course_code, arg_min(course_name, layout_version_id) AS course_name
    FROM (SELECT * FROM course_layout_version UNION ALL BY NAME SELECT * FROM inserted)
    GROUP BY ALL
)
SELECT seq, coalesce(refusal, if(layout_version_id IS NULL, 'skipped', 'inserted')) AS outcome,
       layout_version_id, n.course_name, i.credits::DECIMAL(4, 1) AS hp
FROM checked
LEFT JOIN inserted i USING (seq)
LEFT JOIN names n ON n.course_code = i.course_code
