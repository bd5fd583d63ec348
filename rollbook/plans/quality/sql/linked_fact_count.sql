SELECT staged_rows, dropped_rows, fact_rows - staged_rows + dropped_rows AS extra_rows, fact_rows,
       fact_rows AS linked_rows
FROM (
    SELECT count(*) AS fact_rows, (SELECT count(*) FROM enrollments) AS staged_rows,
           (SELECT count(*) FROM dropped_enrollments) AS dropped_rows
    FROM facts
)
