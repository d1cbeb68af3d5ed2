SELECT instance_id, course_code, layout_version_no, study_period, study_year, hp
FROM ${instance_header}
WHERE course_code = 'ZX9000'
