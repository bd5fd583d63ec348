SELECT student_id, semester, row_number() OVER so_far::INTEGER AS term_no, attempted_credits, earned_credits,
       sum(earned_credits) OVER so_far::BIGINT AS cumulative_credits
FROM (
    SELECT student_id, semester, min(enrollment_date) AS begun_on,
           coalesce(sum(credits) FILTER (credits > 0), 0)::BIGINT AS attempted_credits,
           coalesce(sum(credits) FILTER (credits > 0 AND (points > 0 OR grade = 'P')), 0)::BIGINT AS earned_credits
    FROM sign_ups
    JOIN member_courses USING (course_id)
    WHERE student_id IS NOT NULL AND semester IS NOT NULL AND enrollment_date IS NOT NULL
    GROUP BY student_id, semester
)
WINDOW so_far AS (PARTITION BY student_id ORDER BY begun_on, semester)
