SELECT * EXCLUDE (effective_date, expiry_date, is_current) FROM course_versions WHERE is_current
