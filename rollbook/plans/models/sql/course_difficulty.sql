WITH RECURSIVE grades AS (
    SELECT student_id, course_id, points::DOUBLE AS points
    FROM sign_ups
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND points IS NOT NULL
),
-- Odd steps go from students' strengths to courses' levels, and even steps back again.
both_ways AS (
    SELECT 1 AS parity, student_id AS known, course_id AS fitted, points FROM grades
    UNION ALL SELECT 0, course_id, student_id, points FROM grades
),
steps AS (
    SELECT DISTINCT 0 AS step, student_id AS id, 0::DOUBLE AS effect FROM grades
    UNION ALL
    SELECT step + 1, fitted, sum(points - effect) / (count(*) + 1 - parity)
    FROM steps JOIN both_ways ON known = id AND parity = (step + 1) % 2
    WHERE step < 19
    GROUP BY step, fitted, parity
)
SELECT course_id, count(*) AS graded_enrollments, avg(points) AS mean_points, any_value(effect) AS adjusted_points
FROM grades JOIN steps ON step = 19 AND id = course_id
GROUP BY course_id
