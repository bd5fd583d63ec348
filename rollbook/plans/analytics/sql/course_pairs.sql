WITH taken AS (
    SELECT DISTINCT student_id, course_id, semester
    FROM enrollments
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND semester IS NOT NULL
),
sized AS (SELECT *, count(DISTINCT student_id) OVER (PARTITION BY course_id) AS students FROM taken)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(DISTINCT student_id) AS shared_students,
       a.students AS students_a, b.students AS students_b,
       shared_students / least(a.students, b.students) AS overlap_share
FROM sized a
JOIN sized b USING (student_id, semester)
WHERE a.course_id < b.course_id
GROUP BY a.course_id, b.course_id, a.students, b.students
HAVING shared_students >= 5
