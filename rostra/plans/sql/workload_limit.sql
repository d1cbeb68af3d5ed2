SELECT coalesce(min(max_instances_per_period), 4) FROM allocation_rule
