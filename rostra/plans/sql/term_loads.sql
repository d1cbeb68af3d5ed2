SELECT employee_id, study_year, study_period, count(*) AS n, sum(hours) AS hours
FROM ${holdings}
GROUP BY ALL
