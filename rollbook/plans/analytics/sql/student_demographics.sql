SELECT department_id, gender,
       CASE WHEN age BETWEEN 0 AND 19 THEN 'under_20'
            WHEN age BETWEEN 20 AND 24 THEN '20_24'
            WHEN age BETWEEN 25 AND 34 THEN '25_34'
            WHEN age >= 35 THEN '35_plus'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT s.student_id) AS total_students, count(DISTINCT e.student_id) AS enrolled_students,
       count(e.student_id) AS total_enrollments
FROM (SELECT *, 2026 - year(dob) AS age FROM member_students) s
LEFT JOIN sign_ups e ON e.student_id = s.student_id
GROUP BY 1, 2, 3
