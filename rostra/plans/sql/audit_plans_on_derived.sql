SELECT p.*, p.activity_id IN (SELECT activity_id FROM ${formulas}) AS has_formula,
       (SELECT coalesce(sum(a.allocated_hours), 0)::DECIMAL(22, 2)
        FROM allocation a
        WHERE a.course_instance_id = p.course_instance_id AND a.activity_id = p.activity_id)
           AS allocated_hours
FROM planned_activity p
WHERE p.activity_id IN (SELECT activity_id FROM teaching_activity WHERE is_derived)
