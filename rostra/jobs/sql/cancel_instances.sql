SELECT *
FROM (
    SELECT 'course_instance', instance_id, instance_id, NULL FROM course_instance
    UNION ALL
    SELECT 'planned_activity', planned_activity_id::VARCHAR, course_instance_id, planned_hours
    FROM planned_activity
    UNION ALL
    SELECT 'allocation', allocation_id::VARCHAR, course_instance_id, allocated_hours FROM allocation
) stored (table_name, row_key, instance_id, hours)
WHERE instance_id IN (
    SELECT instance_id FROM course_change WHERE kind = 'cancel'
    INTERSECT SELECT instance_id FROM course_instance
)
