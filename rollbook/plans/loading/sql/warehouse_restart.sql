SELECT table_name, count(DISTINCT id) FILTER (isfinite(extract_date)) AS rows_before, rows_before AS rows_stopped,
       count(DISTINCT id) AS rows_after
FROM (VALUES ('dim_departments'), ('dim_courses'), ('dim_instructors'), ('dim_students')) names(table_name)
LEFT JOIN deliveries USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'dim_date', count(*), count(*), count(*) FROM calendar_days
UNION ALL SELECT 'fact_enrollments', 0, 0, count(*) FROM reloaded_facts
