SELECT course_instance_id, activity_id, activity_name,
       (planned_hours * factor)::DECIMAL(12, 2) AS effective_hours
FROM ${counted_plan}
