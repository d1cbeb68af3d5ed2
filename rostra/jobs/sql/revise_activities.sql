WITH wanted AS (
    SELECT activity_name, arg_max(COLUMNS('factor|is_derived|const_hours|_coeff'), seq)
    FROM setup_change
    WHERE kind = 'revise' AND coalesce(factor > 0, true)
    GROUP BY activity_name
), revised AS (
    SELECT a.activity_id, a.activity_name,
        coalesce(w.factor, a.factor) AS factor,
        coalesce(w.is_derived, a.is_derived) AS is_derived,
        coalesce(f.const_hours, a.const_hours) AS const_hours,
        coalesce(f.hp_coeff, a.hp_coeff) AS hp_coeff,
        coalesce(f.students_coeff, a.students_coeff) AS students_coeff
    FROM teaching_activity a
    LEFT JOIN wanted w ON w.activity_name = a.activity_name
    LEFT JOIN wanted f ON f.activity_name = a.activity_name
        AND a.const_hours + a.hp_coeff + a.students_coeff IS NOT NULL
)
SELECT course_instance_id, activity_id,
    earlier.effective_hours AS hours_before, later.effective_hours AS hours_after
FROM ${report_activity_hours} earlier
FULL JOIN (
    WITH teaching_activity AS (SELECT * FROM revised) SELECT * FROM ${report_activity_hours}
) later USING (course_instance_id, activity_id)
WHERE hours_before IS DISTINCT FROM hours_after
