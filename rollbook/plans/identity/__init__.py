"""Identity resolution: determine which student ids belong to the same person."""
