SELECT department_id, department_name,
       (SELECT count(*) FROM facts WHERE student_department_id = department_id) AS student_enrollments,
       (SELECT count(*) FROM facts WHERE course_department_id = department_id) AS course_enrollments,
       (SELECT count(*) FROM facts WHERE instructor_department_id = department_id) AS instructor_enrollments,
       (SELECT count(*) FROM facts
        WHERE student_department_id = department_id AND course_department_id = department_id
          AND instructor_department_id = department_id) AS internal_enrollments
FROM member_departments
