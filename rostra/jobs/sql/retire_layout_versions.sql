SELECT r.course_code, r.version_no,
       CASE WHEN layout_version_id IS NULL THEN 'unknown'
            WHEN count(instance_id) > 0 THEN 'blocked'
            ELSE 'deleted'
       END AS outcome,
       count(instance_id) AS blocking_instances, min(instance_id) AS first_blocker
FROM (SELECT DISTINCT course_code, version_no FROM course_change WHERE kind = 'retire') r
LEFT JOIN course_layout_version v USING (course_code, version_no)
LEFT JOIN course_instance i ON i.course_code = v.course_code AND i.layout_version_no = v.version_no
WHERE r.course_code IS NOT NULL AND r.version_no IS NOT NULL
GROUP BY r.course_code, r.version_no, layout_version_id
