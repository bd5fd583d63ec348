"""Pre-load data quality checks on the exports and post-load audits of the warehouse."""
