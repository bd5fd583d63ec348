"""Reporting views, the dashboard built on them, and ad-hoc SQL."""
