-- The terms that the SQL definitions of the queries share.
WITH
-- Members: a roster's distinct rows with an id of their own and, except for students, a name.
member_departments AS (
    SELECT * FROM (SELECT DISTINCT * FROM departments WHERE department_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY department_id) = 1 AND department_name IS NOT NULL
),
member_courses AS (
    SELECT * FROM (SELECT DISTINCT * FROM courses WHERE course_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY course_id) = 1 AND course_name IS NOT NULL
),
member_instructors AS (
    SELECT * FROM (SELECT DISTINCT * FROM instructors WHERE instructor_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY instructor_id) = 1 AND instructor_name IS NOT NULL
),
member_students AS (
    SELECT * FROM (SELECT DISTINCT * FROM students WHERE student_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY student_id) = 1
),

-- Accepted rows: the members of each dated extract.
accepted_departments AS (
    SELECT * FROM (SELECT DISTINCT * FROM department_extracts WHERE department_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY department_id, extract_date) = 1 AND department_name IS NOT NULL
),
accepted_courses AS (
    SELECT * FROM (SELECT DISTINCT * FROM course_extracts WHERE course_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY course_id, extract_date) = 1 AND course_name IS NOT NULL
),
accepted_instructors AS (
    SELECT * FROM (SELECT DISTINCT * FROM instructor_extracts WHERE instructor_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY instructor_id, extract_date) = 1 AND instructor_name IS NOT NULL
),
accepted_students AS (
    SELECT * FROM (SELECT DISTINCT * FROM student_extracts WHERE student_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY student_id, extract_date) = 1
),

-- Versions: the accepted rows whose tracked attributes differ from those of the id's previous one.
course_versions AS (
    SELECT row_number() OVER (ORDER BY extract_date, course_id) AS course_sk, * EXCLUDE (extract_date, tracked),
           extract_date AS effective_date,
           lead(extract_date) OVER (PARTITION BY course_id ORDER BY extract_date) AS expiry_date,
           expiry_date IS NULL AS is_current
    FROM (
        SELECT *, [course_name, coalesce(credits::VARCHAR, ''), coalesce(department_id, '')] AS tracked
        FROM accepted_courses
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY course_id ORDER BY extract_date)
    )
),
instructor_versions AS (
    SELECT row_number() OVER (ORDER BY extract_date, instructor_id) AS instructor_sk, * EXCLUDE (extract_date, tracked),
           extract_date AS effective_date,
           lead(extract_date) OVER (PARTITION BY instructor_id ORDER BY extract_date) AS expiry_date,
           expiry_date IS NULL AS is_current
    FROM (
        SELECT *, [instructor_name, coalesce(department_id, '')] AS tracked
        FROM accepted_instructors
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY instructor_id ORDER BY extract_date)
    )
),
student_versions AS (
    SELECT row_number() OVER (ORDER BY extract_date, student_id) AS student_sk, * EXCLUDE (extract_date, tracked),
           extract_date AS effective_date,
           lead(extract_date) OVER (PARTITION BY student_id ORDER BY extract_date) AS expiry_date,
           expiry_date IS NULL AS is_current
    FROM (
        SELECT *, [coalesce(text, '') FOR text IN [first_name, last_name, gender, email, department_id]] AS tracked
        FROM accepted_students
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_id ORDER BY extract_date)
    )
),

-- Every accepted row of every roster, with today's members as the last delivery.
deliveries AS (
    SELECT 'dim_departments' AS table_name, department_id AS id, [department_name] AS tracked, extract_date
    FROM (FROM accepted_departments UNION ALL SELECT *, DATE 'infinity' FROM member_departments)
    UNION ALL
    SELECT 'dim_courses', course_id, [course_name, coalesce(credits::VARCHAR, ''), coalesce(department_id, '')],
           extract_date
    FROM (FROM accepted_courses UNION ALL SELECT *, DATE 'infinity' FROM member_courses)
    UNION ALL
    SELECT 'dim_instructors', instructor_id, [instructor_name, coalesce(department_id, '')], extract_date
    FROM (FROM accepted_instructors UNION ALL SELECT *, DATE 'infinity' FROM member_instructors)
    UNION ALL
    SELECT 'dim_students', student_id,
           [coalesce(text, '') FOR text IN [first_name, last_name, gender, email, department_id]], extract_date
    FROM (FROM accepted_students UNION ALL SELECT *, DATE 'infinity' FROM member_students)
),

students_changed_today AS (
    SELECT id AS student_id, greatest(DATE '2027-01-04', (SELECT max(effective_date) FROM student_versions)) AS today
    FROM deliveries
    WHERE table_name = 'dim_students'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY extract_date) AND isinf(extract_date)
),

calendar_days AS (SELECT DATE '2026-01-01' + range::INTEGER AS day FROM range(365)),

-- The facts of a first load. A course that its roster lists several times multiplies its facts.
facts AS (
    SELECT e.*, strftime(e.enrollment_date, '%Y%m%d')::INTEGER AS date_sk,
           s.first_name, s.last_name, s.gender, s.department_id AS student_department_id,
           c.course_name, c.credits, c.department_id AS course_department_id,
           i.instructor_name, i.department_id AS instructor_department_id,
           coalesce(regexp_extract(e.grade, '\A([ABC])[+-]?\z', 1), '') AS band
    FROM enrollments e
    JOIN member_students s USING (student_id)
    JOIN member_instructors i USING (instructor_id)
    JOIN (FROM courses SEMI JOIN member_courses USING (course_id)) c USING (course_id)
    WHERE e.enrollment_id IS NOT NULL AND year(e.enrollment_date) = 2026
),

-- The facts of a load on top of the extracts' history, where students and instructors who have left still count.
reloaded_facts AS (
    SELECT e.*
    FROM enrollments e
    JOIN (FROM courses SEMI JOIN member_courses USING (course_id)) USING (course_id)
    WHERE e.enrollment_id IS NOT NULL AND year(e.enrollment_date) = 2026
      AND e.student_id IN (SELECT id FROM deliveries WHERE table_name = 'dim_students')
      AND e.instructor_id IN (SELECT id FROM deliveries WHERE table_name = 'dim_instructors')
),

dropped_enrollments AS (
    SELECT e.*,
           CASE WHEN e.enrollment_id IS NULL THEN 'no_id'
                WHEN s.student_id IS NULL THEN 'no_student'
                WHEN c.course_id IS NULL THEN 'no_course'
                WHEN i.instructor_id IS NULL THEN 'no_instructor'
                WHEN year(e.enrollment_date) IS DISTINCT FROM 2026 THEN 'no_date' END AS reason
    FROM enrollments e
    LEFT JOIN member_students s ON s.student_id = e.student_id
    LEFT JOIN member_courses c ON c.course_id = e.course_id
    LEFT JOIN member_instructors i ON i.instructor_id = e.instructor_id
    WHERE reason IS NOT NULL
),

first_load_sizes AS (
    SELECT 'dim_departments' AS table_name, count(*) AS row_count FROM member_departments
    UNION ALL SELECT 'dim_courses', count(*) FROM member_courses
    UNION ALL SELECT 'dim_instructors', count(*) FROM member_instructors
    UNION ALL SELECT 'dim_students', count(*) FROM member_students
    UNION ALL SELECT 'dim_date', count(*) FROM calendar_days
    UNION ALL SELECT 'fact_enrollments', count(*) FROM facts
),

-- Every measure of the facts for each way of grouping them. Halves go away from zero, in integer arithmetic.
measures AS (
    SELECT level, id,
           count(*) AS total_enrollments,
           count(DISTINCT student_id) AS unique_students,
           count(DISTINCT course_id) AS unique_courses,
           count(DISTINCT instructor_id) AS unique_instructors,
           coalesce(sum(credits), 0)::BIGINT AS total_credits,
           (sign(sum(credits)) * ((200 * abs(sum(credits)) + count(credits)) // nullif(2 * count(credits), 0))::BIGINT
               * 0.01)::DECIMAL(12, 2) AS avg_credits,
           count(*) FILTER (band = 'A') AS grade_a_count,
           count(*) FILTER (band = 'B') AS grade_b_count,
           count(*) FILTER (band = 'C') AS grade_c_count,
           ((20000 * grade_a_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS grade_a_pct,
           min(enrollment_date) AS first_enrollment,
           max(enrollment_date) AS last_enrollment
    FROM (
        SELECT *, unnest(['department', 'course', 'instructor', 'month']) AS level,
               unnest([student_department_id, course_id, instructor_id, strftime(enrollment_date, '%Y-%m')]) AS id
        FROM facts
    )
    GROUP BY level, id
),
department_measures AS (FROM member_departments JOIN measures ON level = 'department' AND id = department_id),
course_measures AS (
    FROM member_courses JOIN member_departments USING (department_id)
    JOIN measures ON level = 'course' AND id = course_id
),
instructor_measures AS (
    FROM member_instructors JOIN member_departments USING (department_id)
    JOIN measures ON level = 'instructor' AND id = instructor_id
),

-- Sign-ups: the distinct enrollment rows, with the points of their grades.
sign_ups AS (
    FROM (SELECT DISTINCT * FROM enrollments)
    LEFT JOIN (
        VALUES ('A+', 4.0), ('A', 4.0), ('A-', 3.7), ('B+', 3.3), ('B', 3.0), ('B-', 2.7),
               ('C+', 2.3), ('C', 2.0), ('C-', 1.7), ('D', 1.0), ('F', 0.0)
    ) scale(grade, points) USING (grade)
),

-- Each dated sign-up of a known student with the name of that day.
named_sign_ups AS (
    SELECT e.student_id, e.enrollment_date, e.course_id, e.semester, e.grade, s.first_name, s.last_name
    FROM (SELECT *, row_number() OVER () AS line FROM sign_ups) e
    JOIN accepted_students s USING (student_id)
    WHERE e.enrollment_date IS NOT NULL AND e.course_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line ORDER BY s.extract_date > e.enrollment_date, abs(s.extract_date - e.enrollment_date)
    ) = 1
),

latest_changes AS (
    FROM enrollment_changes WHERE enrollment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY changed_at DESC, change_id DESC) = 1
),

merge_links AS (
    FROM student_merges
    WHERE old_student_id <> new_student_id
    QUALIFY row_number() OVER (PARTITION BY old_student_id ORDER BY merged_on DESC NULLS LAST, new_student_id) = 1
),
-- Walking back from the ends of the chains of merges never enters a circle.
resolved_ids AS (
    WITH RECURSIVE walk AS (
        SELECT old_student_id, new_student_id AS surviving_student_id, 1::BIGINT AS hops
        FROM merge_links
        WHERE new_student_id NOT IN (SELECT old_student_id FROM merge_links)
        UNION ALL
        SELECT l.old_student_id, w.surviving_student_id, w.hops + 1
        FROM walk w JOIN merge_links l ON l.new_student_id = w.old_student_id
    )
    FROM walk
),

-- Raw CSV records with their field values and, unless they are good, the first test they fail.
parsed_records AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
                WHEN len(fields) <> field_count THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[number_at], '[+-]?[0-9]+')
                          AND try_cast(fields[number_at] AS INTEGER) IS NOT NULL)
                     AND fields[number_at] IS NOT NULL THEN 'value'
                WHEN try_cast(fields[date_at] AS DATE)::VARCHAR IS DISTINCT FROM fields[date_at]
                     OR length(fields[date_at]) <> 10 THEN 'value' END AS reason
    FROM (
        SELECT *,
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
                FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
        FROM csv_records
        JOIN (
            VALUES ('departments', 2, NULL, NULL), ('courses', 4, 3, NULL), ('instructors', 3, NULL, NULL),
                   ('students', 7, NULL, 5), ('enrollments', 7, NULL, 5)
        ) layouts(entity, field_count, number_at, date_at) USING (entity)
        WHERE record_no <> 1
    )
)
