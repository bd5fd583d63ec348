SELECT role, from_department_id, to_department_id, count(*) AS transfers, count(DISTINCT id) AS people
FROM (
    SELECT *, lag(to_department_id) OVER in_order AS from_department_id
    FROM (
        SELECT 'student', student_id, extract_date, nullif(department_id, '') FROM accepted_students
        UNION ALL SELECT 'instructor', instructor_id, extract_date, nullif(department_id, '') FROM accepted_instructors
    ) homes(role, id, extract_date, to_department_id)
    WINDOW in_order AS (PARTITION BY role, id ORDER BY extract_date)
    QUALIFY row_number() OVER in_order > 1 AND from_department_id IS DISTINCT FROM to_department_id
)
GROUP BY ALL
