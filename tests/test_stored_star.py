"""Tests for reporting queries over the fact table of a published warehouse."""

from datetime import date

import pytest

from rollbook.defaults import RUN_TIME
from rollbook.model import COURSES, DEPARTMENTS, ENROLLMENTS, INSTRUCTORS, STUDENTS
from rollbook.operators.distinct import count_distinct_keys
from rollbook.plans.loading.warehouse import load_warehouse
from rollbook.plans.reporting import queries
from rollbook.plans.reporting.dashboard import SUMMARIES
from rollbook.plans.reporting.star import PublishedStar
from rollbook.sources.exports import Exports
from rollbook.sources.store import Store
from tests.support import (
    assert_matches_sql_definition,
    collect_multiset,
    get_executed_plan,
    make_df,
    write_exports,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        DEPARTMENTS: [("D0", "Arts"), ("D1", "Law")],
        COURSES: [(f"C{n}", f"Course {n}", n or None, f"D{n % 3}") for n in range(7)],
        INSTRUCTORS: [(f"I{n}", f"Instructor {n}", f"D{n % 3}") for n in range(5)],
        STUDENTS: [
            (f"S{n}", "First", "Last", None, None, None, f"D{n % 3}" if n else None)
            for n in range(150)
        ],
        ENROLLMENTS: [
            (
                f"E{n}",
                f"S{n % 150}",
                f"C{n % 7}",
                f"I{n % 5}",
                date(2026, n % 12 + 1, 1),
                "2026",
                "ABCF"[n % 4],
            )
            for n in range(20_000)
        ],
    }
    return write_exports(tmp_path_factory.mktemp("exports"), tables)


@pytest.fixture(scope="module")
def release(spark, folder):
    return load_warehouse(
        Exports(spark, folder), Store.scratch(spark, "warehouse"), RUN_TIME
    )


@pytest.mark.parametrize("name", SUMMARIES)
def test_summary_matches_sql_definition_without_expand_in_plan(release, folder, name):
    summary_df = SUMMARIES[name](PublishedStar(release))
    assert_matches_sql_definition(summary_df, getattr(queries, name), folder)
    assert "Expand" not in get_executed_plan(summary_df)


def test_count_distinct_keys_handles_full_bigint_range(spark):
    keys = [0, 1, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63)]
    df = make_df(
        spark,
        "name string, key bigint",
        [*(("a", key) for key in [*keys, *keys, None]), (None, None)],
    )
    assert collect_multiset(count_distinct_keys(df, ["name"], "key", "keys")) == {
        ("a", len(keys)): 1,
        (None, 0): 1,
    }
