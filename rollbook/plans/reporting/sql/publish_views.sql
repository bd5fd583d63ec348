SELECT 'vw_current_students' AS view_name, count(*) AS row_count FROM member_students
UNION ALL SELECT 'vw_current_courses', count(*) FROM member_courses
UNION ALL SELECT 'vw_current_instructors', count(*) FROM member_instructors
UNION ALL SELECT 'vw_enrollment_fact', count(*) FROM facts
UNION ALL SELECT 'vw_department_summary', count(*) FROM department_measures
UNION ALL SELECT 'vw_course_performance', count(*) FROM course_measures
UNION ALL SELECT 'vw_monthly_trends', count(*) FROM measures WHERE level = 'month'
UNION ALL SELECT 'vw_instructor_workload', count(*) FROM instructor_measures
