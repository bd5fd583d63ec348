SELECT department_id, semester, count(*) AS total_enrollments, count(points) AS graded_enrollments,
       avg(points) AS mean_points, median(points::DOUBLE) AS median_points
FROM sign_ups
JOIN member_students USING (student_id)
GROUP BY ALL
