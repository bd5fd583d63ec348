SELECT (SELECT count(*) FROM student_versions) + row_number() OVER (ORDER BY student_id) AS student_sk, s.*,
       today AS effective_date, NULL::DATE AS expiry_date, true AS is_current, true AS is_active,
       today::TIMESTAMP AS created_at, today::TIMESTAMP AS updated_at
FROM member_students s
JOIN students_changed_today USING (student_id)
