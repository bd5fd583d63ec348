SELECT * EXCLUDE (effective_date, expiry_date, is_current) FROM student_versions WHERE is_current
