SELECT instance_id, course_code, study_year, study_period, layout_version_no, hp,
       lag(instance_id) OVER runs AS previous_instance_id,
       lag(layout_version_no) OVER runs AS previous_version_no,
       lag(hp) OVER runs AS previous_hp
FROM ${instance_header}
WINDOW runs AS (PARTITION BY course_code ORDER BY study_year, study_period, instance_id)
QUALIFY hp <> previous_hp
