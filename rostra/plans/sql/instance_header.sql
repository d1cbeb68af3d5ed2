SELECT i.instance_id, i.course_code, v.course_name, i.study_year, i.study_period, i.num_students,
       i.layout_version_no, v.hp, v.min_students, v.max_students
FROM course_instance i
JOIN course_layout_version v ON (v.course_code, v.version_no) = (i.course_code, i.layout_version_no)
