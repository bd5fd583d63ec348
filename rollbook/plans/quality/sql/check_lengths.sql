WITH delivered AS (
    SELECT 'departments' AS table_name, to_json(t) AS content FROM departments t
    UNION ALL SELECT 'courses', to_json(t) FROM courses t
    UNION ALL SELECT 'instructors', to_json(t) FROM instructors t
    UNION ALL SELECT 'students', to_json(t) FROM students t
    UNION ALL SELECT 'enrollments', to_json(t) FROM enrollments t
),
declared AS (
    SELECT table_name, unnest(names) AS column_name, unnest(widths) AS max_allowed
    FROM (
        VALUES ('departments', ['department_id', 'department_name'], [50, 100]),
               ('courses', ['course_id', 'course_name', 'department_id'], [50, 200, 50]),
               ('instructors', ['instructor_id', 'instructor_name', 'department_id'], [50, 200, 50]),
               ('students', ['student_id', 'first_name', 'last_name', 'gender', 'email', 'department_id'],
                [50, 100, 100, 20, 200, 50]),
               ('enrollments', ['enrollment_id', 'student_id', 'course_id', 'instructor_id', 'semester', 'grade'],
                [50, 50, 50, 50, 100, 10])
    ) layouts(table_name, names, widths)
)
SELECT table_name, column_name, max_allowed, count(*) FILTER (width > max_allowed) AS too_long_rows,
       max(width)::INTEGER AS longest
FROM (
    SELECT *, length(rtrim(json_extract_string(content, column_name), ' ')) AS width
    FROM declared LEFT JOIN delivered USING (table_name)
)
GROUP BY 1, 2, 3
