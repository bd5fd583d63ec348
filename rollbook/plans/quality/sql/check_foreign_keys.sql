SELECT *, count(*) AS orphan_rows
FROM (
    SELECT 'enrollments' AS table_name, 'student_id' AS column_name, student_id AS missing_id
    FROM enrollments ANTI JOIN students USING (student_id)
    UNION ALL
    SELECT 'enrollments', 'course_id', course_id FROM enrollments ANTI JOIN courses USING (course_id)
    UNION ALL
    SELECT 'enrollments', 'instructor_id', instructor_id FROM enrollments ANTI JOIN instructors USING (instructor_id)
    UNION ALL
    SELECT 'courses', 'department_id', department_id FROM courses ANTI JOIN departments USING (department_id)
    UNION ALL
    SELECT 'instructors', 'department_id', department_id FROM instructors ANTI JOIN departments USING (department_id)
    UNION ALL
    SELECT 'students', 'department_id', department_id FROM students ANTI JOIN departments USING (department_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
