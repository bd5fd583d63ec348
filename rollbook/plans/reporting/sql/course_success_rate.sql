SELECT course_id, course_name, department_name, total_enrollments, grade_a_pct AS success_rate FROM course_measures
