SELECT student_id, count(*) AS entry_count,
       list(struct_pack(enrollment_date, course_id, semester, grade, first_name, last_name)
            ORDER BY enrollment_date, course_id, semester NULLS FIRST, grade NULLS FIRST,
                     first_name NULLS FIRST, last_name NULLS FIRST) AS entries
FROM named_sign_ups
GROUP BY student_id
