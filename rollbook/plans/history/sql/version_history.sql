SELECT student_id, first_name, last_name, effective_date, expiry_date, is_current, department_id
FROM student_versions
WHERE student_id IN (SELECT new_student_id FROM student_merges)
