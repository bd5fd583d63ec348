SELECT student_department_id, month(enrollment_date)::INTEGER AS month, count(*) AS total_enrollments,
       count(DISTINCT student_id) AS unique_students, count(DISTINCT course_id) AS unique_courses,
       (sign(sum(credits)) * ((200 * abs(sum(credits)) + count(credits)) // nullif(2 * count(credits), 0))::BIGINT
           * 0.01)::DECIMAL(12, 2) AS avg_credits
FROM facts
WHERE student_department_id IN ('DEP-01', 'DEP-02', 'DEP-05') AND semester = '2026 Spring' AND grade = 'B'
GROUP BY 1, 2
