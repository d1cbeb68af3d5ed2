SELECT course_instance_id, activity_id, activity_name, hours::DECIMAL(12, 2) AS effective_hours,
       hp, num_students
FROM ${formula_hours}
