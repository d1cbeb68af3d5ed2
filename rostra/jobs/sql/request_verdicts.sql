-- Every request is judged twice: among all requests, and within its own batch only.
WITH checked AS (
    SELECT d.*, study_year, study_period, by_batch, if(by_batch, batch_id, 0) AS scope,
           coalesce(n, 0) AS stored, since IS NOT NULL AS is_held,
           CASE WHEN d.hours IS NULL THEN 'no_hours'
                WHEN department_id IS NULL OR study_year IS NULL OR d.salary_version_id IS NULL
                    THEN 'unknown_reference'
                WHEN d.hours NOT BETWEEN 0 AND 99999999.99 THEN 'bad_hours'
                WHEN allocation_id IS NOT NULL THEN 'duplicate'
           END AS refusal
    FROM (SELECT *, course_instance_id AS instance_id FROM ${drafted_requests}) d
    LEFT JOIN employee USING (employee_id)
    LEFT JOIN course_instance USING (instance_id)
    LEFT JOIN allocation USING (employee_id, course_instance_id, activity_id)
    LEFT JOIN ${term_loads} USING (employee_id, study_year, study_period)
    LEFT JOIN ${holdings} USING (employee_id, instance_id, study_year, study_period),
    (VALUES (false), (true)) modes (by_batch)
), turns AS (
    SELECT by_batch, scope, employee_id, instance_id,
           row_number() OVER (
               PARTITION BY by_batch, scope, employee_id, study_year, study_period ORDER BY min(seq)
           ) AS turn
    FROM checked
    WHERE refusal IS NULL AND NOT is_held
    GROUP BY by_batch, scope, employee_id, instance_id, study_year, study_period
)
SELECT *,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN stored + coalesce(turn, 0) > ${workload_limit} THEN 'over_limit'
            WHEN seq > min(seq) OVER (
                PARTITION BY by_batch, scope, employee_id, instance_id, activity_id, refusal
            ) THEN 'duplicate'
            ELSE 'inserted'
       END AS outcome
FROM checked
LEFT JOIN turns USING (by_batch, scope, employee_id, instance_id)
