-- All columns but enrollment_sk, which numbers the facts in no particular order.
SELECT enrollment_id, student_sk, course_sk, instructor_sk, date_sk, enrollment_date, semester, grade, credits,
       TIMESTAMP '2027-01-04' AS created_at, student_id, course_id, instructor_id
FROM facts
JOIN (SELECT student_id, rank() OVER (ORDER BY student_id) AS student_sk FROM member_students) USING (student_id)
JOIN (SELECT course_id, rank() OVER (ORDER BY course_id) AS course_sk FROM member_courses) USING (course_id)
JOIN (SELECT instructor_id, rank() OVER (ORDER BY instructor_id) AS instructor_sk FROM member_instructors)
     USING (instructor_id)
