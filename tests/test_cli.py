from pathlib import Path

import pytest

from rollbook.catalogue import all_queries
from rollbook.cli import main
from rollbook.model import DEPARTMENTS
from rollbook.plans.reporting.dashboard import CHART_DATA
from rollbook.plans.reporting.export import get_current_export_path
from rollbook.sources.store import Store
from tests.awkward import generate_edge_case_exports
from tests.campus import make_tiny_campus
from tests.support import collect_multiset, write_exports

pytestmark = pytest.mark.usefixtures("spark")


def test_load_audit_sql_and_dashboard_end_to_end(spark, store, tmp_path, capsys):
    export_dir = write_exports(tmp_path / "exports", make_tiny_campus())
    output_store = Store(spark, str(tmp_path / "output"))
    assert (
        main(
            [
                "load",
                export_dir,
                store.location,
                "--calendar",
                "2026-03-01",
                "2026-03-31",
            ]
        )
        == 0
    )
    assert main(["audit", store.location]) == 0
    assert "dim_date|31|31|" in capsys.readouterr().out.replace(" ", "")

    sql = "SELECT department_name FROM vw_department_summary"
    assert main(["sql", store.location, sql, "--export-to", output_store.location]) == 0
    assert collect_multiset(
        spark.read.csv(get_current_export_path(output_store, "sql"), header=True)
    ) == {("First",): 1}

    assert (
        main(
            [
                "dashboard",
                store.location,
                output_store.location,
                "--department",
                "D1",
                "--grade",
                "A",
            ]
        )
        == 0
    )
    assert ("success", "Course", 100.0) in collect_multiset(
        output_store.latest().read(CHART_DATA)
    )


def test_failed_command_returns_nonzero_exit_code(store, tmp_path, caplog):
    export_dir = write_exports(
        tmp_path / "exports", make_tiny_campus() | {DEPARTMENTS: [("D1", None)]}
    )
    assert main(["load", export_dir, store.location, "--strict"]) == 1
    assert "departments no_name" in caplog.text
    assert main(["audit", store.location]) == 1


def test_runs_builtin_query_by_name(tmp_path, capsys):
    assert (
        main(["query", "student_gpa", write_exports(tmp_path, make_tiny_campus())]) == 0
    )
    assert "|S1|1|3|4.0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("backfill", "dim_students"),
        ("backfill --strict", "extract_verdicts"),
        ("stage-records", "rejected_csv_records"),
        ("merge-changes", "applied_changes"),
        ("stream grading-delay", "grading_matches"),
    ],
)
def test_job_publishes_output_table(store, tmp_path, command, table):
    assert (
        main(
            [
                *command.split(),
                write_exports(
                    tmp_path / "exports", generate_edge_case_exports(seed=10)
                ),
                store.location,
            ]
        )
        == 0
    )
    assert store.latest().row_count(table) > 0


def test_maintenance_commands(store, tmp_path, capsys):
    assert (
        main(
            [
                "check",
                write_exports(
                    tmp_path / "exports", make_tiny_campus() | {DEPARTMENTS: []}
                ),
            ]
        )
        == 0
    )
    assert "|students|department_id|D1|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["reset", store.location]) == 0
    assert main(["migrate", store.location]) == 0
    capsys.readouterr()
    assert main(["unused", store.location, "--keep", "1"]) == 0
    assert f"{store.location}/data/dim_date-1-" in capsys.readouterr().out


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in readme] == []
