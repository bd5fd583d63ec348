SELECT grouping(student_department_id) = 1 AS all_departments, grouping(semester) = 1 AS all_semesters,
       grouping(grade) = 1 AS all_grades, student_department_id, semester, grade, count(*) AS total_enrollments,
       count(DISTINCT student_id) AS unique_students, coalesce(sum(credits), 0)::BIGINT AS total_credits
FROM facts
GROUP BY CUBE (student_department_id, semester, grade)
HAVING count(*) > 0
