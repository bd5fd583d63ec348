SELECT course_id, range::INTEGER AS month, count(*) FILTER (month(enrollment_date) = range) AS total_enrollments,
       total_enrollments - lag(total_enrollments) OVER in_order AS delta,
       100 * delta / nullif(lag(total_enrollments) OVER in_order, 0) AS delta_pct
FROM sign_ups, range(1, 13)
WHERE course_id IS NOT NULL AND year(enrollment_date) = 2026
GROUP BY course_id, range
WINDOW in_order AS (PARTITION BY course_id ORDER BY range)
