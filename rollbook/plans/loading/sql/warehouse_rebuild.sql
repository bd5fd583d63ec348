SELECT table_name, 0::BIGINT AS rows_after_reset, row_count,
       CASE WHEN row_count > 0 THEN 1::BIGINT END AS min_key, nullif(row_count, 0) AS max_key
FROM first_load_sizes
WHERE table_name <> 'dim_date'
