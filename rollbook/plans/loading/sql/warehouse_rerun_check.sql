SELECT table_name, row_count AS first_rows, row_count AS second_rows, 0::BIGINT AS changed_rows FROM first_load_sizes
