SELECT instance_id, i.num_students AS students_before,
       coalesce(students, i.num_students) AS num_students, seq AS applied_seq
FROM course_instance i
LEFT JOIN ${newest_enrolment} USING (instance_id)
