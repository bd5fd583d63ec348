SELECT e.*, strftime(day, '%Y%m%d')::INTEGER AS date_sk
FROM enrollments e
LEFT JOIN calendar_days ON day = enrollment_date
