SELECT 'student_department_id' AS filter_name, student_department_id AS value FROM facts
UNION SELECT 'semester', semester FROM facts
UNION SELECT 'grade', grade FROM facts
