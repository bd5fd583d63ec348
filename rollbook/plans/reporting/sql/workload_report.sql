SELECT instructor_id, instructor_name, department_name, total_enrollments, unique_courses, unique_students
FROM instructor_measures
