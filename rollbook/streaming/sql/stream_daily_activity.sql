SELECT changed_at::DATE AS activity_date, op, count(DISTINCT change_id) AS changes,
       count(DISTINCT change_id) FILTER (logged_at > changed_at + INTERVAL 24 HOURS) AS late_changes,
       max(logged_at) AS last_logged_at
FROM enrollment_changes
GROUP BY 1, 2
