SELECT * EXCLUDE (student_sk) FROM student_versions
