WITH held AS ${holdings}, requests AS (
    SELECT DISTINCT seq, employee_id, instance_id, study_year, study_period,
           coalesce(n, 0) AS stored,
           since IS NOT NULL AS is_held
    FROM (SELECT *, course_instance_id AS instance_id FROM allocation_request)
    JOIN employee USING (employee_id)
    JOIN course_instance USING (instance_id)
    LEFT JOIN ${term_loads} USING (employee_id, study_year, study_period)
    LEFT JOIN held USING (employee_id, instance_id, study_year, study_period)
    WHERE kind IN ('share', 'derived')
), places AS (
    SELECT employee_id, instance_id, study_year, study_period, min(seq) AS since
    FROM requests
    WHERE NOT is_held
    GROUP BY employee_id, instance_id, study_year, study_period, stored
    QUALIFY stored + row_number() OVER (
        PARTITION BY employee_id, study_year, study_period ORDER BY min(seq)
    ) <= ${workload_limit}
), counted AS (
    SELECT r.*, stored + (NOT is_held)::INTEGER + (
        SELECT count(*) FROM places p
        WHERE p.employee_id = r.employee_id AND p.study_year = r.study_year
            AND p.study_period = r.study_period AND p.instance_id <> r.instance_id
            AND p.since < r.seq
    ) AS n
    FROM requests r
)
SELECT *, n <= ${workload_limit} AS accepted FROM counted
