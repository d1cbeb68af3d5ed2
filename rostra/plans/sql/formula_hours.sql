SELECT instance_id AS course_instance_id, activity_id, activity_name, hp, num_students,
       round(const_hours + hp_coeff * hp + students_coeff::DECIMAL(24, 4) * num_students, 2)
           AS hours
FROM ${instance_header}, ${formulas}
