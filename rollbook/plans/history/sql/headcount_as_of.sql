SELECT day AS as_of_date, nullif(department_id, '') AS department_id, count(*) AS headcount
FROM (
    FROM calendar_days JOIN accepted_students ON extract_date <= day
    WHERE day = last_day(day)
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY day, student_id)
)
GROUP BY 1, 2
