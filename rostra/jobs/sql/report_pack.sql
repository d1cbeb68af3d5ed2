SELECT report, row_count, coalesce(total, 0)::DECIMAL(22, 2) AS control_total
FROM (
    SELECT 'report_activity_hours', count(*), sum(effective_hours) FROM ${report_activity_hours}
    UNION ALL
    SELECT 'report_course_versions', count(*), sum(hp)::DECIMAL(22, 2)
    FROM ${report_course_versions}
    UNION ALL
    SELECT 'report_total_hours', count(*), sum(total_effective_hours) FROM ${report_total_hours}
    UNION ALL SELECT 'report_allocation_cost', count(*), sum(cost) FROM ${report_allocation_cost}
    UNION ALL SELECT 'report_instance_cost', count(*), sum(total_cost) FROM ${report_instance_cost}
    UNION ALL
    SELECT 'report_department_cost', count(*), sum(total_cost) FROM ${report_department_cost}
    UNION ALL SELECT 'report_over_limit', count(*), sum(n)::BIGINT FROM ${report_over_limit}
) totals (report, row_count, total)
