WITH checked AS (
    SELECT seq, instance_id, a.activity_id, hours,
           CASE WHEN a.activity_id IS NULL THEN 'ignored'
                WHEN NOT coalesce(hours BETWEEN 0 AND 99999999.99, false) THEN 'invalid'
                WHEN NOT coalesce(instance_id IN (SELECT instance_id FROM course_instance), false)
                    THEN 'unknown_instance'
                WHEN is_derived THEN 'derived'
                WHEN planned_activity_id IS NOT NULL THEN 'duplicate'
           END AS refusal
    FROM ${course_rows}
    LEFT JOIN teaching_activity a USING (activity_name)
    LEFT JOIN planned_activity p ON course_instance_id = instance_id
        AND p.activity_id = a.activity_id
    WHERE kind = 'plan'
), inserted AS (
    SELECT seq, activity_id, hours,
           (SELECT coalesce(max(planned_activity_id), 0) FROM planned_activity)
               + row_number() OVER (ORDER BY seq) AS planned_activity_id
    FROM checked
    WHERE seq IN (SELECT min(seq) FROM checked WHERE refusal IS NULL
                  GROUP BY instance_id, activity_id)
)
SELECT seq, coalesce(refusal, if(planned_activity_id IS NULL, 'duplicate', 'inserted')) AS outcome,
       planned_activity_id, i.activity_id, i.hours::DECIMAL(10, 2) AS planned_hours
FROM checked
LEFT JOIN inserted i USING (seq)
