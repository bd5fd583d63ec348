SELECT v.* REPLACE (today AS expiry_date, false AS is_current), true AS is_active,
       effective_date::TIMESTAMP AS created_at, today::TIMESTAMP AS updated_at
FROM student_versions v
JOIN students_changed_today USING (student_id)
WHERE v.is_current
