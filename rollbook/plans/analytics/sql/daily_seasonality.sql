SELECT day AS enrollment_date, total AS total_enrollments,
       avg(total) OVER (ORDER BY day ROWS 6 PRECEDING) AS week_avg,
       sum(total) OVER (ORDER BY day)::BIGINT AS year_to_date,
       avg(total) OVER (PARTITION BY isodow(day)) / nullif(avg(total) OVER (), 0) AS weekday_index
FROM (
    SELECT day, count(enrollment_date) AS total
    FROM calendar_days LEFT JOIN sign_ups ON enrollment_date = day
    GROUP BY day
)
