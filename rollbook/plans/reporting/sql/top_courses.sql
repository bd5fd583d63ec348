SELECT course_id, course_name, department_id AS course_department_id, total_enrollments, unique_students,
       unique_instructors, avg_credits
FROM course_measures
ORDER BY total_enrollments DESC, course_id
LIMIT 5
