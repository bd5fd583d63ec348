SELECT enrollment_id, student_id, course_id, instructor_id, enrollment_date, semester, grade, change_id, changed_at
FROM latest_changes
WHERE op <> 'D'
