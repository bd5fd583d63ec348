SELECT student_id, count(*) AS graded_enrollments, sum(credits)::BIGINT AS graded_credits,
       sum(10 * points * credits)::DOUBLE / (10 * sum(credits)) AS gpa
FROM sign_ups
JOIN member_courses USING (course_id)
WHERE student_id IS NOT NULL AND points IS NOT NULL AND credits > 0
GROUP BY student_id
