WITH named AS (
    SELECT DISTINCT course_code,
        (SELECT count(*) FROM course_layout_version WHERE course_code = r.course_code) AS versions,
        (SELECT count(*) FROM course_instance WHERE course_code = r.course_code) AS instances
    FROM registry_change r WHERE kind = 'withdraw' AND course_code IS NOT NULL
)
SELECT course_code,
    if(versions = 0, 'unknown', if(instances > 0, 'blocked', 'deleted')) AS outcome,
    if(outcome = 'blocked', instances, 0) AS blocking_instances,
    if(outcome = 'deleted', versions, 0) AS versions_deleted
FROM named
