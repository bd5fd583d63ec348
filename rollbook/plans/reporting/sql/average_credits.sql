SELECT (SELECT avg(avg_credits) FROM department_measures) AS avg_credits, avg(credits) AS weighted_avg_credits
FROM facts
JOIN member_departments ON department_id = student_department_id
