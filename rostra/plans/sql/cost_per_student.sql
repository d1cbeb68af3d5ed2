SELECT course_code, study_year, count(*) AS instances, sum(num_students)::BIGINT AS students,
       sum(cost)::DECIMAL(22, 2) AS total_cost,
       sum(cost)::DOUBLE / nullif(sum(num_students), 0) AS cost_per_student,
       sum(cost)::DOUBLE / nullif(sum(num_students * hp), 0) AS cost_per_student_credit
FROM (
    SELECT h.*, coalesce(total_cost, 0) AS cost
    FROM ${instance_header} h
    LEFT JOIN ${cost_by_instance} USING (instance_id)
)
GROUP BY ALL
