SELECT instance_id, activity_id, students AS num_students,
       (const_hours + hp_coeff * hp + students_coeff::DECIMAL(24, 4) * students)::DECIMAL(12, 2)
           AS effective_hours
FROM ${newest_enrolment}
JOIN ${instance_header} USING (instance_id), ${formulas}
