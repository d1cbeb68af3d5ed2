WITH changes AS (
    SELECT seq, new_limit,
        coalesce(lag(new_limit) OVER (ORDER BY seq), ${workload_limit}) AS old_limit
    FROM (
        SELECT DISTINCT seq, max_instances_per_period AS new_limit
        FROM setup_change WHERE kind = 'limit' AND max_instances_per_period >= 1
    )
), loads AS (
    SELECT employee_id, study_year, study_period, count(DISTINCT instance_id) AS n
    FROM allocation JOIN course_instance ON instance_id = course_instance_id
    GROUP BY ALL
)
SELECT seq, loads.*, old_limit, new_limit, n > new_limit AS over_limit
FROM changes JOIN loads ON (n > old_limit) <> (n > new_limit)
