SELECT enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade, date_sk, credits,
       student_department_id
FROM facts
