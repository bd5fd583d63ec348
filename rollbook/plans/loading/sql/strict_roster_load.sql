WITH delivered AS (
    SELECT 'departments' AS roster, extract_date, department_id AS id, to_json(t)::VARCHAR AS content,
           department_name IS NULL AS nameless, [department_id, department_name] AS texts, [50, 100] AS widths
    FROM department_extracts t
    UNION ALL
    SELECT 'courses', extract_date, course_id, to_json(t), course_name IS NULL,
           [course_id, course_name, department_id], [50, 200, 50]
    FROM course_extracts t
    UNION ALL
    SELECT 'instructors', extract_date, instructor_id, to_json(t), instructor_name IS NULL,
           [instructor_id, instructor_name, department_id], [50, 200, 50]
    FROM instructor_extracts t
    UNION ALL
    SELECT 'students', extract_date, student_id, to_json(t), false,
           [student_id, first_name, last_name, gender, email, department_id], [50, 100, 100, 20, 200, 50]
    FROM student_extracts t
),
judged AS (
    SELECT *, id IS NULL OR nameless OR count(DISTINCT content) OVER (PARTITION BY roster, extract_date, id) > 1
              OR list_bool_or([length(rtrim(texts[n + 1], ' ')) > widths[n + 1] FOR n IN range(len(texts))]) AS bad
    FROM delivered
),
extracts AS (
    SELECT roster, extract_date, count(*) AS staged_rows, count(*) FILTER (bad) AS bad_rows, bad_rows = 0 AS loaded
    FROM judged
    GROUP BY roster, extract_date
)
SELECT *, (
    SELECT count(DISTINCT id) FROM delivered d JOIN extracts x USING (roster, extract_date)
    WHERE x.loaded AND d.roster = e.roster AND d.extract_date <= e.extract_date
) AS current_rows
FROM extracts e
