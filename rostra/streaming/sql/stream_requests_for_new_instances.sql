SELECT r.seq, r.course_instance_id, min(a.seq) AS announcement_seq,
       arg_min(r.sent_at < a.sent_at, a.seq) AS request_first
FROM allocation_request r
LEFT JOIN course_change a ON a.kind = 'instance' AND a.instance_id = r.course_instance_id
    AND a.sent_at BETWEEN r.sent_at - INTERVAL 336 HOURS AND r.sent_at + INTERVAL 336 HOURS
WHERE r.kind IN ('share', 'derived') AND r.sent_at IS NOT NULL AND r.course_instance_id IS NOT NULL
    AND r.course_instance_id NOT IN (SELECT instance_id FROM course_instance)
GROUP BY ALL
