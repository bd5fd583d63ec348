"""Source export readers, file writers and storage for published tables."""
