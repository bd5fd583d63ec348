SELECT e.* REPLACE (coalesce(surviving_student_id, student_id) AS student_id), old_student_id AS retired_id
FROM enrollments e
LEFT JOIN resolved_ids ON old_student_id = student_id
