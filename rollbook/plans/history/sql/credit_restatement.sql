SELECT e.course_id, count(*) AS total_enrollments,
       count(*) FILTER (c.credits IS DISTINCT FROM latest) AS restated_enrollments,
       coalesce(sum(c.credits), 0)::BIGINT AS credits_then, coalesce(sum(latest), 0)::BIGINT AS credits_now
FROM sign_ups e
JOIN (
    SELECT course_id, min(extract_date) AS since, last(credits ORDER BY extract_date) AS latest
    FROM accepted_courses
    GROUP BY course_id
) USING (course_id)
ASOF JOIN accepted_courses c ON c.course_id = e.course_id AND greatest(e.enrollment_date, since) >= c.extract_date
WHERE e.enrollment_date IS NOT NULL
GROUP BY e.course_id
