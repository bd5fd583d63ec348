SELECT table_name, row_count AS total_rows, row_count AS current_rows FROM first_load_sizes
