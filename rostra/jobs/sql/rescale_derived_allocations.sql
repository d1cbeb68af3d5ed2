WITH hundredths AS (
    SELECT allocation_id, allocated_hours, course_instance_id, activity_id,
           (hours * 100)::HUGEINT AS target,
           (sum(allocated_hours) OVER work * 100)::HUGEINT AS whole,
           (sum(allocated_hours) OVER (work ORDER BY allocation_id) * 100)::HUGEINT AS so_far
    FROM allocation
    JOIN ${formula_hours} USING (course_instance_id, activity_id)
    WINDOW work AS (PARTITION BY course_instance_id, activity_id)
), marks AS (
    SELECT *, sign(so_far) * ((2 * target * abs(so_far) + whole) // (2 * whole)) AS mark
    FROM hundredths
    WHERE whole > 0 AND target >= 0 AND target <> whole
)
SELECT allocation_id, allocated_hours AS old_hours,
       ((mark - lag(mark, 1, 0) OVER work)::DECIMAL(16, 0) * 0.01)::DECIMAL(12, 2) AS new_hours
FROM marks
WINDOW work AS (PARTITION BY course_instance_id, activity_id ORDER BY allocation_id)
