SELECT *, total_enrollments - lag(total_enrollments) OVER (PARTITION BY department_id ORDER BY quarter) AS delta,
       100 * total_enrollments / nullif(sum(total_enrollments) OVER (PARTITION BY quarter), 0) AS share_pct,
       rank() OVER (PARTITION BY quarter ORDER BY total_enrollments DESC)::INTEGER AS quarter_rank
FROM (
    SELECT department_id, range::INTEGER AS quarter,
           count(*) FILTER (quarter(enrollment_date) = range) AS total_enrollments,
           count(DISTINCT student_id) FILTER (quarter(enrollment_date) = range) AS unique_students
    FROM sign_ups JOIN member_courses USING (course_id), range(1, 5)
    WHERE department_id IS NOT NULL AND year(enrollment_date) = 2026
    GROUP BY department_id, range
)
