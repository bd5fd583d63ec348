SELECT enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade,
       change_id AS last_change_id
FROM latest_changes
WHERE op <> 'D'
UNION ALL
SELECT *, NULL FROM enrollments ANTI JOIN latest_changes USING (enrollment_id)
