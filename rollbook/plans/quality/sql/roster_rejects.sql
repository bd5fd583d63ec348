WITH delivered AS (
    SELECT 'departments' AS table_name, department_id AS id, to_json(t)::VARCHAR AS content,
           department_name IS NULL AS nameless, [department_id, department_name] AS texts, [50, 100] AS widths
    FROM departments t
    UNION ALL
    SELECT 'courses', course_id, to_json(t), course_name IS NULL, [course_id, course_name, department_id], [50, 200, 50]
    FROM courses t
    UNION ALL
    SELECT 'instructors', instructor_id, to_json(t), instructor_name IS NULL,
           [instructor_id, instructor_name, department_id], [50, 200, 50]
    FROM instructors t
    UNION ALL
    SELECT 'students', student_id, to_json(t), false,
           [student_id, first_name, last_name, gender, email, department_id], [50, 100, 100, 20, 200, 50]
    FROM students t
)
SELECT table_name, id,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN count(DISTINCT content) > 1 THEN 'conflicting_rows'
            WHEN bool_or(nameless) THEN 'no_name'
            WHEN bool_or(list_bool_or([length(rtrim(texts[n + 1], ' ')) > widths[n + 1] FOR n IN range(len(texts))]))
                THEN 'too_wide' END AS reason,
       count(*) AS row_count
FROM delivered
GROUP BY table_name, id
HAVING reason IS NOT NULL
