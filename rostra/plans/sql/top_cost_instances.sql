SELECT study_year, study_period,
       row_number() OVER (term ORDER BY total_cost DESC, instance_id)::INTEGER AS "position",
       instance_id, course_code, total_cost,
       total_cost::DOUBLE / nullif(sum(total_cost) OVER term, 0) AS period_share
FROM ${cost_by_instance}
JOIN course_instance USING (instance_id)
WINDOW term AS (PARTITION BY study_year, study_period)
QUALIFY "position" <= 10
