SELECT file_name, record_no, fields[1] AS student_id, fields[2] AS first_name, fields[3] AS last_name,
       fields[4] AS gender, try_cast(fields[5] AS DATE) AS dob, fields[6] AS email, fields[7] AS department_id
FROM parsed_records
WHERE entity = 'students' AND reason IS NULL
