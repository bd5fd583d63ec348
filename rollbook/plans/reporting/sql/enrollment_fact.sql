-- All columns but enrollment_sk, which only has to be positive and unique.
SELECT enrollment_id, student_id, first_name, last_name, gender, student_department_id,
       course_id, course_name, credits AS course_credits, instructor_id, instructor_name, date_sk, enrollment_date,
       year(enrollment_date)::INTEGER AS enrollment_year, month(enrollment_date)::INTEGER AS enrollment_month,
       quarter(enrollment_date)::INTEGER AS enrollment_quarter, dayname(enrollment_date) AS enrollment_day,
       isodow(enrollment_date) >= 6 AS is_weekend, monthname(enrollment_date) AS enrollment_month_name,
       semester, grade, credits AS enrollment_credits, TIMESTAMP '2027-01-04' AS created_at
FROM facts
