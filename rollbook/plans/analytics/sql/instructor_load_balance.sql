SELECT *, median(credit_hours) OVER (PARTITION BY department_id, semester) AS department_median,
       credit_hours > 0 AND credit_hours >= 2 * department_median AS is_overloaded
FROM (
    SELECT instructor_id, semester, i.department_id,
           coalesce(sum(credits) FILTER (credits > 0), 0)::BIGINT AS credit_hours
    FROM sign_ups
    JOIN member_instructors i USING (instructor_id)
    JOIN member_courses USING (course_id)
    WHERE semester IS NOT NULL
    GROUP BY 1, 2, 3
)
