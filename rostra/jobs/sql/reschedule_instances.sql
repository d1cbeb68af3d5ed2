WITH held AS ${holdings}, moves AS (
    SELECT instance_id, arg_max(study_year, seq) AS new_year,
           arg_max(study_period, seq) AS new_period
    FROM course_change
    WHERE kind = 'reschedule' AND study_year BETWEEN 2000 AND 2100
        AND study_period IN ('P1', 'P2', 'P3', 'P4')
    GROUP BY ALL
), afterwards AS (
    SELECT employee_id, coalesce(new_year, study_year) AS study_year,
           coalesce(new_period, study_period) AS study_period, count(*) AS m
    FROM held
    LEFT JOIN moves USING (instance_id)
    GROUP BY ALL
)
SELECT employee_id, study_year, study_period, coalesce(n, 0) AS n_before, coalesce(m, 0) AS n_after,
       n_after > ${workload_limit} AS over_limit
FROM ${term_loads}
FULL JOIN afterwards USING (employee_id, study_year, study_period)
WHERE n_before <> n_after AND greatest(n_before, n_after) > ${workload_limit}
