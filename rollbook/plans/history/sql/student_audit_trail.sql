SELECT student_id, extract_date AS changed_on, column_name, lag(nullif(value, '')) OVER in_order AS old_value,
       nullif(value, '') AS new_value
FROM accepted_students
UNPIVOT INCLUDE NULLS (value FOR column_name IN (first_name, last_name, gender, email, department_id))
WINDOW in_order AS (PARTITION BY student_id, column_name ORDER BY extract_date)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
