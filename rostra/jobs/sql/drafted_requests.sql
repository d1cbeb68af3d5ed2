SELECT DISTINCT r.seq, r.kind, r.batch_id, r.employee_id, r.course_instance_id,
       coalesce(p.activity_id, f.activity_id) AS activity_id, s.salary_version_id, s.salary_hour,
       coalesce(round((p.planned_hours * p.factor)::DECIMAL(20, 4) * r.hours_share, 2), f.hours)
           ::DECIMAL(22, 2) AS hours
FROM allocation_request r
LEFT JOIN ${counted_plan} p ON r.kind = 'share'
    AND p.course_instance_id = r.course_instance_id AND p.activity_name = r.activity_name
LEFT JOIN ${formula_hours} f ON r.kind = 'derived'
    AND f.course_instance_id = r.course_instance_id AND f.activity_name = r.activity_name
LEFT JOIN employee_salary_history s
    ON s.employee_id = r.employee_id AND s.version_no = r.salary_version_no
WHERE r.kind IN ('share', 'derived')
