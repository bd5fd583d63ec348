SELECT 'stg_departments' AS table_name, count(*) AS row_count, 0::BIGINT AS rejected_rows FROM departments
UNION ALL SELECT 'stg_courses', count(*), 0 FROM courses
UNION ALL SELECT 'stg_instructors', count(*), 0 FROM instructors
UNION ALL SELECT 'stg_students', count(*), 0 FROM students
UNION ALL SELECT 'stg_enrollments', count(*), 0 FROM enrollments
UNION ALL
SELECT *,
       CASE table_name
           WHEN 'dim_departments' THEN
               (SELECT count(*) FROM departments ANTI JOIN member_departments USING (department_id))
           WHEN 'dim_courses' THEN (SELECT count(*) FROM courses ANTI JOIN member_courses USING (course_id))
           WHEN 'dim_instructors' THEN
               (SELECT count(*) FROM instructors ANTI JOIN member_instructors USING (instructor_id))
           WHEN 'dim_students' THEN (SELECT count(*) FROM students ANTI JOIN member_students USING (student_id))
           WHEN 'fact_enrollments' THEN (SELECT count(*) FROM dropped_enrollments)
           ELSE 0
       END
FROM first_load_sizes
