-- Each typed-in text that is a plain decimal, cut after the digit that decides rounding.
SELECT text,
       coalesce(
           TRY_CAST(regexp_extract(text, '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30, 3)),
           CASE WHEN contains(text, '-') THEN -1000000000000 ELSE 1000000000000 END
       ) AS number
FROM (
    SELECT salary_hour AS text FROM staff_change
    UNION SELECT hp FROM course_change
    UNION SELECT planned_hours FROM course_change
)
WHERE regexp_full_match(text, ' *-?[0-9]+(\.[0-9]+)? *')
