WITH checked AS (
    SELECT seq, instance_id, layout_version_id AS pinned,
           CASE WHEN NOT coalesce(
                    length(instance_id) <= 32 AND course_code IS NOT NULL AND version_no IS NOT NULL
                    AND study_year BETWEEN 2000 AND 2100
                    AND study_period IN ('P1', 'P2', 'P3', 'P4')
                    AND num_students >= 0, false) THEN 'invalid'
                WHEN layout_version_id IS NULL THEN 'unknown_layout'
                WHEN instance_id IN (SELECT instance_id FROM course_instance) THEN 'skipped'
           END AS refusal
    FROM (SELECT DISTINCT * FROM course_change WHERE kind = 'instance')
    LEFT JOIN course_layout_version USING (course_code, version_no)
)
SELECT seq, instance_id,
       coalesce(
           refusal,
           if(seq = min(seq) OVER (PARTITION BY instance_id, refusal), 'inserted', 'skipped')
       ) AS outcome,
       CASE WHEN outcome = 'inserted' THEN pinned END AS layout_version_id
FROM checked
