"""CSV exports of report rows.

Each export is written to a new folder and then published, superseding the previous export of the same name.
In-progress downloads of the old files are unaffected, and the previous export stays current if the new one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.sources.csv_files import write_csv
from rollbook.sources.store import Store


def export_csv(df: DataFrame, store: Store, name: str) -> str:
    """Write ``df`` as CSV, publish it as the current export for ``name``, and return its folder path."""
    draft = store.draft()
    draft.exports[name] = draft.new_folder(name)
    path = store.data_path(draft.exports[name])
    write_csv(df, path)
    draft.publish()
    return path


def get_current_export_path(store: Store, name: str) -> str | None:
    """Return the folder path of the current export for ``name``, or ``None`` if there is none."""
    folder = store.latest().exports.get(name)
    return folder and store.data_path(folder)
