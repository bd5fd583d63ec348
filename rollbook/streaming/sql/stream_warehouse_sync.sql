SELECT course_id, count(*) AS total_enrollments, count(DISTINCT student_id) AS unique_students,
       count(*) FILTER (grade IN ('A+', 'A', 'A-')) AS grade_a_count,
       min(enrollment_date) AS first_enrollment, max(enrollment_date) AS last_enrollment
FROM (
    SELECT enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade
    FROM latest_changes WHERE op <> 'D'
    UNION ALL
    SELECT * FROM enrollments ANTI JOIN latest_changes USING (enrollment_id)
)
JOIN (FROM courses SEMI JOIN member_courses USING (course_id)) USING (course_id)
WHERE enrollment_id IS NOT NULL AND year(enrollment_date) = 2026
  AND student_id IN (SELECT student_id FROM member_students)
  AND instructor_id IN (SELECT instructor_id FROM member_instructors)
  AND department_id IN (SELECT department_id FROM member_departments)
GROUP BY course_id
