WITH RECURSIVE people AS (
    SELECT *, translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM students
    WHERE student_id IS NOT NULL
),
links AS (
    SELECT a.student_id AS one, b.student_id AS other
    FROM people a JOIN people b USING (address) WHERE address LIKE '%@%'
    UNION
    SELECT a.student_id, b.student_id
    FROM people a JOIN people b USING (dob, first_name, last_name) WHERE first_name <> '' AND last_name <> ''
),
reachable AS (
    SELECT student_id, student_id AS reached FROM people
    UNION
    SELECT student_id, other FROM reachable JOIN links ON one = reached
)
SELECT student_id, min(reached) AS person_id, count(DISTINCT reached) AS group_size FROM reachable GROUP BY student_id
