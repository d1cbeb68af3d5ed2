SELECT employee_id, instance_id, study_year, study_period,
       row_number() OVER (PARTITION BY employee_id, study_year, study_period ORDER BY since)
           AS "position",
       allocations, hours::DECIMAL(22, 2) AS total_hours
FROM ${holdings}
QUALIFY "position" > ${workload_limit}
