SELECT instructor_id, instructor_name, department_id AS instructor_department_id, total_enrollments,
       unique_courses, unique_students, first_enrollment, last_enrollment
FROM instructor_measures
