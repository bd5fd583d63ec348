"""Academic analytics on the enrollment export. Exact duplicate rows count once unless stated otherwise."""
