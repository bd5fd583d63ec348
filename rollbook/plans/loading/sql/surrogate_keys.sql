SELECT student_id, row_number() OVER (ORDER BY min(extract_date) NULLS LAST, student_id) AS student_key,
       min(extract_date) AS first_extract_date
FROM (FROM student_extracts UNION ALL BY NAME FROM students)
WHERE student_id IS NOT NULL
GROUP BY student_id
