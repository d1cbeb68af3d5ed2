WITH winners AS (
    SELECT instance_id AS course_instance_id, activity_id, max(seq) AS seq,
           arg_max(hours, seq)::DECIMAL(10, 2) AS hours
    FROM ${course_rows}
    JOIN teaching_activity USING (activity_name)
    WHERE kind = 'replan' AND NOT is_derived AND hours BETWEEN 0 AND 99999999.99
        AND instance_id IN (SELECT instance_id FROM course_instance)
    GROUP BY ALL
)
SELECT course_instance_id, activity_id,
       coalesce(
           p.planned_activity_id,
           (SELECT coalesce(max(planned_activity_id), 0) FROM planned_activity)
               + row_number() OVER (PARTITION BY p.planned_activity_id ORDER BY seq)
       ) AS planned_activity_id,
       coalesce(hours, p.planned_hours) AS planned_hours,
       CASE WHEN p.planned_activity_id IS NULL THEN 'inserted'
            WHEN hours <> p.planned_hours THEN 'updated'
            ELSE 'kept'
       END AS status
FROM planned_activity p
FULL JOIN winners USING (course_instance_id, activity_id)
