SELECT course_id, course_name, department_id AS course_department_id, total_enrollments, unique_students,
       unique_instructors, avg_credits, grade_a_count, grade_b_count, grade_c_count, first_enrollment, last_enrollment
FROM course_measures
