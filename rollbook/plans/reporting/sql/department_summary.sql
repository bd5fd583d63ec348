SELECT department_id, department_name, total_enrollments, unique_students, unique_courses, avg_credits,
       grade_a_count, grade_b_count, grade_c_count
FROM department_measures
