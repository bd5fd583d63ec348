SELECT s.enrollment_id, enrolled_at, min(g.changed_at) AS graded_at,
       (graded_at::DATE - enrolled_at::DATE)::INTEGER AS delay_days
FROM (SELECT enrollment_id, min(changed_at) AS enrolled_at FROM enrollment_changes WHERE op = 'I' GROUP BY 1) s
LEFT JOIN enrollment_changes g
     ON g.enrollment_id = s.enrollment_id AND g.op = 'U' AND g.grade <> '' AND g.changed_at >= enrolled_at
WHERE s.enrollment_id IS NOT NULL
GROUP BY s.enrollment_id, enrolled_at
