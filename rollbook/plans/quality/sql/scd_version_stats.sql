SELECT table_name, total_versions, unique_ids, unique_ids AS current_versions,
       total_versions - unique_ids AS historical_versions
FROM (
    SELECT 'dim_courses', count(*), count(DISTINCT course_id) FROM course_versions
    UNION ALL SELECT 'dim_instructors', count(*), count(DISTINCT instructor_id) FROM instructor_versions
    UNION ALL SELECT 'dim_students', count(*), count(DISTINCT student_id) FROM student_versions
) counts(table_name, total_versions, unique_ids)
