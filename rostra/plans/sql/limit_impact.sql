SELECT candidate_limit, study_year, study_period, count(*) AS employees,
       count(*) FILTER (n > candidate_limit) AS employees_over,
       sum(greatest(n - candidate_limit, 0))::BIGINT AS excess_instances
FROM (SELECT *, unnest(range(1, 11))::INTEGER AS candidate_limit FROM ${term_loads})
GROUP BY ALL
