"""Migrate a legacy fact table that predates the calendar dimension to the current schema."""

from __future__ import annotations

from rollbook.defaults import PERIOD
from rollbook.errors import ConstraintViolation
from rollbook.functions.dates import Period
from rollbook.model import CALENDAR, FACTS, UNDATED_FACTS, Table
from rollbook.operators.calendar import fill_date_key
from rollbook.plans.loading.steps import fill_calendar, publish
from rollbook.session import run_concurrently
from rollbook.sources.store import Release, Store


def register_legacy_facts(path: str, legacy_table: Table, store: Store) -> Release:
    """Publish a legacy fact table in place as the starting point of a migration."""
    draft = store.draft()
    draft.adopt(FACTS.name, path, legacy_table.schema)
    return draft.publish()


def backfill_date_keys(
    store: Store, period: Period = PERIOD, *, strict: bool = False
) -> Release:
    """Repopulate the calendar, backfill ``date_sk`` on every fact, and make the column required.

    Facts whose date is not in the calendar are quarantined, or fail the migration if ``strict`` is set. Previously
    quarantined facts are retried, so reruns are idempotent and extending the calendar restores them.
    """
    draft = store.draft()
    fill_calendar(draft, period)
    facts = draft.read(FACTS.name)
    if UNDATED_FACTS in draft:
        facts = facts.unionByName(draft.read(UNDATED_FACTS))
    backfilled = fill_date_key(facts, draft.read(CALENDAR.name))
    _, undated_count = run_concurrently(
        store.spark,
        [
            lambda: draft.replace(
                FACTS.name,
                backfilled.filter("date_sk IS NOT NULL"),
                required=["date_sk"],
            ),
            lambda: draft.replace(UNDATED_FACTS, backfilled.filter("date_sk IS NULL")),
        ],
    )
    if strict and undated_count:
        raise ConstraintViolation(
            f"{undated_count} facts have no day between {period.first} and {period.last}"
        )
    return publish(draft)
