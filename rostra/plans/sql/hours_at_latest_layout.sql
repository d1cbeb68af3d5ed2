WITH latest AS (
    SELECT course_code, max(version_no) AS latest_version_no, arg_max(hp, version_no) AS latest_hp
    FROM course_layout_version
    GROUP BY ALL
), parts AS (
    SELECT *, const_hours + students_coeff::DECIMAL(24, 4) * num_students AS without_credits
    FROM ${instance_header}
    JOIN latest USING (course_code)
    LEFT JOIN ${formulas} ON true
    WHERE layout_version_no <> latest_version_no
), totals AS (
    SELECT instance_id, layout_version_no AS pinned_version_no, latest_version_no,
           coalesce(sum(round(without_credits + hp_coeff * hp, 2)), 0)::DECIMAL(22, 2)
               AS pinned_hours,
           coalesce(sum(round(without_credits + hp_coeff * latest_hp, 2)), 0)::DECIMAL(22, 2)
               AS latest_hours
    FROM parts
    GROUP BY ALL
)
SELECT *, (latest_hours - pinned_hours)::DECIMAL(22, 2) AS change_hours FROM totals
