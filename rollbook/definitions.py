"""Reference SQL for query results, in the DuckDB dialect, over tables named after the exports.

A definition specifies what a query returns without regard to scalability. It is stored in ``sql/<query name>.sql``
next to the query's module, and may use the CTEs in ``common_tables.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(query: Callable) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        with_common_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_common_ctes(statement: str) -> str:
    common_ctes = (files(__package__) / "common_tables.sql").read_text(encoding="utf-8")
    return f"{common_ctes}SELECT * FROM (\n{statement}\n)"
