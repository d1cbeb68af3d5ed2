SELECT sent_at::DATE AS sent_date, kind, count(DISTINCT seq) AS requests, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM allocation_request
WHERE kind IN ('share', 'derived', 'move') AND sent_at IS NOT NULL
GROUP BY ALL
