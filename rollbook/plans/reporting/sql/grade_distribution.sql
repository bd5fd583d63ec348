SELECT department_name, sum(grade_a_count)::BIGINT AS grade_a_count, sum(grade_b_count)::BIGINT AS grade_b_count,
       sum(grade_c_count)::BIGINT AS grade_c_count
FROM department_measures
GROUP BY ALL
