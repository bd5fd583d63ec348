WITH compared AS (
    SELECT *, lag(tracked) OVER (PARTITION BY table_name, id ORDER BY extract_date) AS previous,
           previous IS NULL OR (tracked <> previous AND table_name <> 'dim_departments') AS inserts,
           extract_date = DATE 'infinity' AS today
    FROM deliveries
)
SELECT table_name, count(*) FILTER (inserts) AS total_rows, count(DISTINCT id) AS current_rows,
       count(*) FILTER (today AND inserts) AS inserted_rows,
       count(*) FILTER (today AND tracked <> previous) AS updated_rows
FROM (VALUES ('dim_departments'), ('dim_courses'), ('dim_instructors'), ('dim_students')) names(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
UNION ALL SELECT 'dim_date', count(*), count(*), count(*), 0 FROM calendar_days
UNION ALL SELECT 'fact_enrollments', count(*), count(*), count(*), 0 FROM reloaded_facts
