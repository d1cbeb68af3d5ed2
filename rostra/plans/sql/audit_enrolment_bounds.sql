SELECT instance_id, course_code, num_students, min_students, max_students,
       if(num_students < min_students, 'under', 'over') AS problem,
       abs(num_students::BIGINT - if(problem = 'under', min_students, max_students)) AS gap
FROM ${instance_header}
WHERE num_students NOT BETWEEN min_students AND max_students
