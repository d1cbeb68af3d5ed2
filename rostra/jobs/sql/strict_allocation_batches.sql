SELECT batch_id, count(*) AS request_count, NOT bool_or(fails) AS commits,
       if(commits, count(*) FILTER (outcome = 'inserted'), 0) AS insert_count,
       min(seq) FILTER (fails) AS failed_seq, arg_min(outcome, seq) FILTER (fails) AS failed_outcome
FROM (SELECT *, outcome NOT IN ('inserted', 'no_hours') AS fails FROM ${request_verdicts})
WHERE by_batch AND batch_id IS NOT NULL
GROUP BY batch_id
