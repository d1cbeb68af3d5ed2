SELECT instance_id, num_students AS students, seq
FROM course_change
WHERE kind = 'enrol' AND num_students >= 0
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY sent_at DESC NULLS LAST, seq DESC) = 1
