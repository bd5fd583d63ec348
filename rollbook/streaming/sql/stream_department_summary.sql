SELECT department_id, total_enrollments, unique_students, total_credits, grade_a_count, grade_b_count, grade_c_count
FROM department_measures
