SELECT course_id, course_name, credits, total_enrollments, grade_a_count FROM course_measures
