SELECT student_id, course_id, instructor_id, enrollment_date, count(*) AS row_count,
       count(DISTINCT enrollment_id) AS distinct_ids, count(DISTINCT grade) AS distinct_grades
FROM enrollments
WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND instructor_id IS NOT NULL AND enrollment_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
