WITH counted AS (
    SELECT 'departments' AS table_name, count(*) AS total_rows, count(COLUMNS(['department_id', 'department_name']))
    FROM departments
    UNION ALL BY NAME
    SELECT 'courses' AS table_name, count(*) AS total_rows, count(COLUMNS(['course_id', 'course_name'])) FROM courses
    UNION ALL BY NAME
    SELECT 'instructors' AS table_name, count(*) AS total_rows, count(COLUMNS(['instructor_id', 'instructor_name']))
    FROM instructors
    UNION ALL BY NAME
    SELECT 'students' AS table_name, count(*) AS total_rows, count(COLUMNS(['student_id'])) FROM students
    UNION ALL BY NAME
    SELECT 'enrollments' AS table_name, count(*) AS total_rows, count(COLUMNS(* EXCLUDE (semester, grade)))
    FROM enrollments
)
SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled)
