WITH firsts AS (
    FROM enrollments
    JOIN (SELECT student_id, min(effective_date) AS student_since FROM student_versions GROUP BY 1)
         USING (student_id)
    JOIN (SELECT course_id, min(effective_date) AS course_since FROM course_versions GROUP BY 1)
         USING (course_id)
    JOIN (SELECT instructor_id, min(effective_date) AS instructor_since FROM instructor_versions GROUP BY 1)
         USING (instructor_id)
    WHERE enrollment_id IS NOT NULL AND year(enrollment_date) = 2026
)
SELECT e.enrollment_id, e.student_id, e.course_id, e.instructor_id, e.enrollment_date,
       s.effective_date AS student_effective_date, c.effective_date AS course_effective_date,
       i.effective_date AS instructor_effective_date,
       s.department_id AS student_department_id, c.credits, i.department_id AS instructor_department_id
FROM firsts e
ASOF JOIN student_versions s
     ON s.student_id = e.student_id AND greatest(e.enrollment_date, e.student_since) >= s.effective_date
ASOF JOIN course_versions c
     ON c.course_id = e.course_id AND greatest(e.enrollment_date, e.course_since) >= c.effective_date
ASOF JOIN instructor_versions i
     ON i.instructor_id = e.instructor_id AND greatest(e.enrollment_date, e.instructor_since) >= i.effective_date
