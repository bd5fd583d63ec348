SELECT instructor_name, sum(total_enrollments)::BIGINT AS total_enrollments FROM instructor_measures GROUP BY ALL
