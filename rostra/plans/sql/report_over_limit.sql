SELECT employee_id, study_year, study_period, n
FROM ${term_loads}
WHERE n > (SELECT min(max_instances_per_period) FROM allocation_rule)
