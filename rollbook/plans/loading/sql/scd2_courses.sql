SELECT *, true AS is_active, effective_date::TIMESTAMP AS created_at,
       coalesce(expiry_date, effective_date)::TIMESTAMP AS updated_at
FROM course_versions
