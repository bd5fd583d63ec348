SELECT file_name, entity, count(*) AS source_records, count(*) - count(reason) AS staged_rows,
       count(reason) AS rejected_records, count(reason) = 0 AS reconciled
FROM parsed_records
GROUP BY file_name, entity
