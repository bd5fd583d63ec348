SELECT * EXCLUDE (effective_date, expiry_date, is_current) FROM instructor_versions WHERE is_current
