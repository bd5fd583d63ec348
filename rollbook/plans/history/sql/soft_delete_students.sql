WITH attendance AS (
    SELECT student_id, extract_date, seen.student_id IS NOT NULL AS present,
           lag(present, 1, false) OVER (PARTITION BY student_id ORDER BY extract_date) AS was_present
    FROM (SELECT student_id, min(extract_date) AS since FROM student_extracts WHERE student_id IS NOT NULL GROUP BY 1)
    JOIN (SELECT DISTINCT extract_date FROM student_extracts) ON extract_date >= since
    LEFT JOIN (SELECT DISTINCT student_id, extract_date FROM student_extracts) seen USING (student_id, extract_date)
)
SELECT student_id, min(extract_date) AS first_seen, max(extract_date) FILTER (present) AS last_seen,
       arg_max(present, extract_date) AS is_active,
       CASE WHEN NOT is_active THEN max(extract_date) FILTER (was_present) END AS deactivated_on,
       count(*) FILTER (present AND NOT was_present) - 1 AS reactivations
FROM attendance
GROUP BY student_id
