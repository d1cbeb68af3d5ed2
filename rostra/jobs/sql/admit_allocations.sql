SELECT seq, employee_id, study_year, study_period, n, accepted,
       CASE WHEN NOT accepted THEN format(
           'employee {} may hold at most {} course instances in period {} of {}',
           employee_id, ${workload_limit}, study_period, study_year)
       END AS reason
FROM ${admitted_requests}
