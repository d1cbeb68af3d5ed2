SELECT course_instance_id AS instance_id, activity_id, effective_hours,
       coalesce(given, 0)::DECIMAL(22, 2) AS allocated_hours,
       (coalesce(effective_hours, 0) - allocated_hours)::DECIMAL(22, 2) AS gap_hours,
       CASE WHEN effective_hours IS NULL THEN 'unplanned'
            WHEN gap_hours = 0 THEN 'covered'
            WHEN given IS NULL THEN 'unstaffed'
            WHEN gap_hours > 0 THEN 'under'
            ELSE 'over'
       END AS status
FROM ${report_activity_hours}
FULL JOIN (
    SELECT course_instance_id, activity_id, sum(allocated_hours) AS given
    FROM allocation
    GROUP BY ALL
) USING (course_instance_id, activity_id)
WHERE course_instance_id IN (SELECT instance_id FROM ${instance_header})
