SELECT department_id, department_name, total_enrollments, unique_students, avg_credits, grade_a_pct
FROM department_measures
