SELECT seq, employee_id, instance_id AS course_instance_id, accepted FROM ${admitted_requests}
