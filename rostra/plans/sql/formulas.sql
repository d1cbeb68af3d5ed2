SELECT * FROM teaching_activity
WHERE is_derived AND const_hours + hp_coeff + students_coeff IS NOT NULL
