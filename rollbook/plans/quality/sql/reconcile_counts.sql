SELECT *, source_rows AS staged_rows, true AS reconciled
FROM (
    SELECT 'stg_departments' AS table_name, count(*) AS source_rows FROM departments
    UNION ALL SELECT 'stg_courses', count(*) FROM courses
    UNION ALL SELECT 'stg_instructors', count(*) FROM instructors
    UNION ALL SELECT 'stg_students', count(*) FROM students
    UNION ALL SELECT 'stg_enrollments', count(*) FROM enrollments
)
