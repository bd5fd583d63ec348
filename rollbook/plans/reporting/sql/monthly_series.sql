SELECT month(enrollment_date)::INTEGER AS month, monthname(enrollment_date) AS month_name, count(*) AS total_enrollments
FROM facts
GROUP BY ALL
