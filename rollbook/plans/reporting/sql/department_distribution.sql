SELECT department_name, sum(total_enrollments)::BIGINT AS total_enrollments FROM department_measures GROUP BY ALL
