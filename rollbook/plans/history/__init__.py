"""Change tracking and point-in-time reports based on dimension history."""
