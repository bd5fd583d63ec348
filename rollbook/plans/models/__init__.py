"""Models trained on enrollment data using joins and aggregations, with parameters represented as tables."""
