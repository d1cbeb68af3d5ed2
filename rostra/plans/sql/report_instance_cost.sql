SELECT instance_id, total_cost::DECIMAL(12, 2) AS total_cost FROM ${cost_by_instance}
