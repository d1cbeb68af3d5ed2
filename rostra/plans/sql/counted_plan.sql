SELECT * FROM planned_activity JOIN teaching_activity USING (activity_id) WHERE NOT is_derived
