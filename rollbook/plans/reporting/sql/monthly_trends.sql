SELECT year(first_enrollment)::INTEGER AS year, month(first_enrollment)::INTEGER AS month,
       monthname(first_enrollment) AS month_name, quarter(first_enrollment)::INTEGER AS quarter,
       total_enrollments, unique_students, unique_courses, avg_credits
FROM measures
WHERE level = 'month'
