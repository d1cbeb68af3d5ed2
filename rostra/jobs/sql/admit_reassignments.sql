WITH placed AS (
    SELECT * FROM allocation JOIN course_instance ON instance_id = course_instance_id
), targets AS (
    SELECT DISTINCT seq, a.allocation_id, a.activity_id, e.employee_id, i.*
    FROM allocation_request r
    JOIN allocation a USING (allocation_id)
    JOIN employee e ON e.employee_id = coalesce(r.employee_id, a.employee_id)
    JOIN course_instance i ON i.instance_id = coalesce(r.course_instance_id, a.course_instance_id)
    WHERE kind = 'move'
), counted AS (
    SELECT seq,
           count(DISTINCT p.instance_id) FILTER (p.allocation_id <> t.allocation_id)
               + (count(*) FILTER (p.instance_id = t.instance_id) = 0)::INTEGER AS n,
           bool_or(p.allocation_id <> t.allocation_id AND p.instance_id = t.instance_id
                   AND p.activity_id = t.activity_id) AS clashes
    FROM targets t
    LEFT JOIN placed p USING (employee_id, study_year, study_period)
    GROUP BY seq
)
SELECT seq,
       CASE WHEN n IS NULL THEN 'unknown'
            WHEN clashes THEN 'duplicate'
            WHEN n > ${workload_limit} THEN 'over_limit'
            ELSE 'accepted'
       END AS outcome,
       n
FROM (SELECT DISTINCT seq FROM allocation_request WHERE kind = 'move')
LEFT JOIN counted USING (seq)
