"""Reference DuckDB SQL, over the same tables, for the corpus queries that have a SQL equivalent."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

QUALITY_VERDICTS_SQL = (_SQL_DIR / "quality_verdicts.sql").read_text(encoding="utf-8")
ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text(encoding="utf-8")
