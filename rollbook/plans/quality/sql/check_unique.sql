SELECT table_name, id, count(*) AS row_count, count(DISTINCT content) AS distinct_rows, distinct_rows > 1 AS is_conflict
FROM (
    SELECT 'departments' AS table_name, department_id AS id, to_json(t)::VARCHAR AS content FROM departments t
    UNION ALL SELECT 'courses', course_id, to_json(t) FROM courses t
    UNION ALL SELECT 'instructors', instructor_id, to_json(t) FROM instructors t
    UNION ALL SELECT 'students', student_id, to_json(t) FROM students t
    UNION ALL SELECT 'enrollments', enrollment_id, to_json(t) FROM enrollments t
)
WHERE id IS NOT NULL
GROUP BY table_name, id
HAVING count(*) > 1
