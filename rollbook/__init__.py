"""Rollbook: a dimensional warehouse of course enrollments, built on Apache Spark."""

__version__ = "0.1.0"
