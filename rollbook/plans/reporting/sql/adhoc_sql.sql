SELECT department_id, department_name, quarter(enrollment_date)::INTEGER AS enrollment_quarter,
       count(*) AS total_enrollments,
       count(*) FILTER (course_department_id <> department_id) AS enrollments_elsewhere,
       count(*) FILTER (isodow(enrollment_date) >= 6) AS weekend_enrollments
FROM facts
JOIN member_departments ON department_id = student_department_id
GROUP BY 1, 2, 3
