SELECT list_min(months)::INTEGER AS cohort_month, range::INTEGER AS active_month, count(*) AS cohort_size,
       count(*) FILTER (list_contains(months, range)) AS active_students, active_students / cohort_size AS retention
FROM (
    SELECT list(DISTINCT month(enrollment_date)) AS months
    FROM enrollments
    WHERE student_id IS NOT NULL AND year(enrollment_date) = 2026
    GROUP BY student_id
)
JOIN range(1, 13) ON range >= list_min(months)
GROUP BY 1, range
