SELECT course_name, sum(grade_a_pct)::DOUBLE / count(*) AS success_rate FROM course_measures GROUP BY ALL
