WITH cells(kind, table_name, column_name, row_key, old_id, may_change) AS (
    SELECT 'rekey_department', 'department', 'department_id', department_id::VARCHAR,
        department_id::VARCHAR, manager_employee_id IS NULL FROM department
    UNION ALL SELECT 'rekey_department', 'employee', 'department_id', employee_id::VARCHAR,
        department_id::VARCHAR, false FROM employee
    UNION ALL SELECT 'rekey_instance', 'course_instance', 'instance_id', instance_id,
        instance_id, true FROM course_instance
    UNION ALL SELECT 'rekey_instance', 'planned_activity', 'course_instance_id',
        planned_activity_id::VARCHAR, course_instance_id, false FROM planned_activity
    UNION ALL SELECT 'rekey_instance', 'allocation', 'course_instance_id', allocation_id::VARCHAR,
        course_instance_id, false FROM allocation
    UNION ALL SELECT 'rekey_activity', 'teaching_activity', 'activity_id', activity_id::VARCHAR,
        activity_id::VARCHAR, true FROM teaching_activity
    UNION ALL SELECT 'rekey_activity', 'planned_activity', 'activity_id',
        planned_activity_id::VARCHAR, activity_id::VARCHAR, false FROM planned_activity
    UNION ALL SELECT 'rekey_activity', 'allocation', 'activity_id', allocation_id::VARCHAR,
        activity_id::VARCHAR, false FROM allocation
), requests(seq, kind, old_id, new_id) AS (
    SELECT seq, kind, department_id::VARCHAR, new_department_id::VARCHAR
        FROM registry_change WHERE kind = 'rekey_department'
    UNION SELECT seq, kind, instance_id, new_instance_id
        FROM registry_change WHERE kind = 'rekey_instance'
    UNION SELECT seq, kind, activity_id::VARCHAR, new_activity_id::VARCHAR
        FROM setup_change WHERE kind = 'rekey_activity'
), applied AS (
    SELECT * FROM requests r
    WHERE length(new_id) <= 32
        AND EXISTS (SELECT 1 FROM cells WHERE kind = r.kind AND old_id = r.old_id AND may_change)
        AND NOT EXISTS (SELECT 1 FROM cells WHERE kind = r.kind AND old_id = r.new_id)
    QUALIFY seq = min(seq) OVER (PARTITION BY kind, old_id)
        AND seq = min(seq) OVER (PARTITION BY kind, new_id)
)
SELECT table_name, column_name, row_key, old_id, new_id FROM cells JOIN applied USING (kind, old_id)
