SELECT * FROM ${planned_hours}
UNION ALL
SELECT * EXCLUDE (hp, num_students) FROM ${derived_hours}
