SELECT 'department' AS chart, department_name AS label, sum(total_enrollments)::DOUBLE AS value
FROM department_measures GROUP BY 2
UNION ALL SELECT 'grade_a', department_name, sum(grade_a_count) FROM department_measures GROUP BY 2
UNION ALL SELECT 'grade_b', department_name, sum(grade_b_count) FROM department_measures GROUP BY 2
UNION ALL SELECT 'grade_c', department_name, sum(grade_c_count) FROM department_measures GROUP BY 2
UNION ALL SELECT 'month', monthname(enrollment_date), count(*) FROM facts GROUP BY 2
UNION ALL SELECT 'instructor', instructor_name, sum(total_enrollments) FROM instructor_measures GROUP BY 2
UNION ALL SELECT 'success', course_name, sum(grade_a_pct)::DOUBLE / count(*) FROM course_measures GROUP BY 2
UNION ALL SELECT 'credits', 'all', avg(avg_credits) FROM department_measures HAVING count(*) > 0
