SELECT seq, outcome,
       CASE WHEN outcome = 'inserted' THEN (SELECT coalesce(max(allocation_id), 0) FROM allocation)
           + row_number() OVER (PARTITION BY outcome ORDER BY seq)
       END AS allocation_id,
       CASE WHEN outcome = 'inserted' THEN salary_version_id END AS salary_version_id,
       CASE WHEN outcome = 'inserted' THEN hours END::DECIMAL(10, 2) AS allocated_hours
FROM ${request_verdicts}
WHERE NOT by_batch
