SELECT study_year, study_period, count(*) AS instances, count(total_cost) AS staffed_instances,
       sum(num_students)::BIGINT AS students,
       sum(coalesce(total_effective_hours, 0))::DECIMAL(22, 2) AS total_hours,
       sum(coalesce(total_cost, 0))::DECIMAL(22, 2) AS total_cost
FROM ${instance_header}
NATURAL LEFT JOIN ${report_total_hours}
LEFT JOIN ${report_instance_cost} USING (instance_id)
GROUP BY ALL
