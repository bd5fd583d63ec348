"""Command-line interface with one subcommand per manual or scheduled job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.catalogue import all_queries
from rollbook.defaults import PERIOD
from rollbook.errors import ConstraintViolation, RollbookError
from rollbook.functions.dates import Period
from rollbook.model import (
    CSV_RECORDS,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    EXPORTS,
    FACT_DIMENSIONS,
    UNDATED_FACTS,
)
from rollbook.plans.loading import change_merge, migration, staging, strict, warehouse
from rollbook.plans.quality import audits, checks
from rollbook.plans.reporting import dashboard, named_views
from rollbook.plans.reporting.export import export_csv
from rollbook.plans.reporting.star import PublishedStar, Selection
from rollbook.session import SINGLE_MACHINE_SETTINGS, build_session
from rollbook.sources.exports import FILE_FORMATS, Exports
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.store import Store
from rollbook.streaming.jobs import STREAM_JOBS

log = logging.getLogger(__name__)


class Commands:
    """Subcommand handlers that share a session and parsed options. Method docstrings are used as help text."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    def load(self) -> None:
        """Stage today's exports, merge the dimensions, and rebuild the calendar and the facts."""
        release = warehouse.load_warehouse(
            self._exports(),
            self._store(),
            self.options.run_time,
            period=self._period(),
            strict=self.options.strict,
        )
        self._show(warehouse.load_report(release))

    def backfill(self) -> None:
        """Backfill dimension history from the dated extracts."""
        if self.options.strict:
            self._show(
                strict.strict_load_report(
                    strict.load_extracts_strictly(self._exports(), self._store())
                )
            )
        else:
            self._show(
                warehouse.load_report(
                    warehouse.backfill_history(self._exports(), self._store())
                )
            )

    def reset(self) -> None:
        """Create the warehouse, or reinitialize it without history."""
        self._show(
            warehouse.load_report(
                warehouse.reset_warehouse(self._store(), self._period())
            )
        )

    def migrate(self) -> None:
        """Repopulate the calendar and backfill date keys on the stored facts."""
        release = migration.backfill_date_keys(
            self._store(), self._period(), strict=self.options.strict
        )
        log.info("%d facts have no date key", release.row_count(UNDATED_FACTS))

    def stage_files(self) -> None:
        """Stage each valid CSV file atomically and report why the others were rejected."""
        exports = Exports(self.spark, self.options.exports, "csv")
        release = staging.stage_files(
            {table: exports.path(table) for table in EXPORTS}, self._store()
        )
        self._show(release.read(staging.FILE_LOAD_STATUS.name))

    def stage_records(self) -> None:
        """Stage a batch of raw CSV records and reconcile it per file."""
        records = self._exports().read(CSV_RECORDS)
        self._show(
            staging.reconcile_records(
                records, staging.stage_records(records, self._store())
            )
        )

    def merge_changes(self) -> None:
        """Merge the change log into the stored enrollments, bootstrapping from the export on the first run."""
        exports, store = self._exports(), self._store()
        if change_merge.MERGED_ENROLLMENTS.name not in store.latest():
            change_merge.bootstrap_enrollments(exports.path(ENROLLMENTS), store)
        change_merge.merge_changes(exports.read(ENROLLMENT_CHANGES), store)

    def stream(self) -> None:
        """Keep a table up to date as files arrive."""
        job = STREAM_JOBS[self.options.job]
        if self.options.interval:
            job.follow(
                self._exports(), self._store(), self.options.interval
            ).awaitTermination()
        else:
            self._show(job.catch_up(self._exports(), self._store()))

    def check(self) -> None:
        """Report data quality issues in the exports."""
        for report in (
            checks.missing_values,
            checks.overlong_texts,
            checks.repeated_ids,
            checks.unlisted_ids,
        ):
            print(inspect.getdoc(report))
            self._show(report(self._exports()))

    def audit(self) -> None:
        """Report row and version counts for the published tables, and fail on key violations."""
        release = self._store().latest()
        self._show(audits.count_table_rows(release))
        self._show(
            audits.compute_version_stats(
                {dim: release.read(dim.table.name) for dim in FACT_DIMENSIONS}
            )
        )
        if violations := audits.broken_keys(release).collect():
            raise ConstraintViolation(f"keys are broken: {violations}")

    def dashboard(self) -> None:
        """Write summaries and chart data for the published warehouse, with optional filters."""
        filters = Selection(
            self.options.department, self.options.semester, self.options.grade
        )
        star = PublishedStar(self._store().latest(), filters)
        release = dashboard.refresh_dashboard(
            star, Store(self.spark, self.options.output)
        )
        self._show(
            release.read(dashboard.CHART_DATA).groupBy("chart").count().orderBy("chart")
        )

    def publish_views(self) -> None:
        """Register the tables and views in a metastore database for BI tools; they stay in sync with later loads."""
        warehouse.publish_to_metastore(self._store(), self.options.database)

    def sql(self) -> None:
        """Run a SQL query against the published tables and views."""
        self._deliver(
            named_views.run_sql(self._store().latest(), self.options.statement), "sql"
        )

    def query(self) -> None:
        """Run a built-in query on a directory of Parquet exports."""
        with scratch_scope(self.spark):
            self._deliver(
                all_queries()[self.options.name](self.spark, self.options.exports),
                self.options.name,
            )

    def unused(self) -> None:
        """List the data directories that the latest releases no longer reference."""
        print(*self._store().unused_folders(self.options.keep), sep="\n")

    def _exports(self) -> Exports:
        return Exports(
            self.spark, self.options.exports, getattr(self.options, "format", "parquet")
        )

    def _store(self) -> Store:
        return Store(self.spark, self.options.warehouse)

    def _period(self) -> Period:
        return Period(*self.options.calendar)

    def _show(self, df: DataFrame) -> None:
        df.show(self.options.show, truncate=60)

    def _deliver(self, df: DataFrame, name: str) -> None:
        if self.options.export_to:
            print(export_csv(df, Store(self.spark, self.options.export_to), name))
        else:
            self._show(df)


_ARGUMENTS = {
    "exports": {"help": "folder of the source tables"},
    "warehouse": {"help": "folder of the stored tables"},
    "output": {"help": "folder of the stored results"},
    "database": {"help": "name of the metastore database"},
    "statement": {"help": "one query in Spark SQL"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "name",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "--format": {"choices": list(FILE_FORMATS), "default": "parquet"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time to stamp the load with (default: now)",
    },
    "--calendar": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "default": (PERIOD.first, PERIOD.last),
        "help": f"the days of the calendar (default: {PERIOD.first} {PERIOD.last})",
    },
    "--strict": {
        "action": "store_true",
        "help": "refuse faulty input instead of setting its bad rows aside",
    },
    "--interval": {
        "help": "look for files this often, such as '1 minute' (default: catch up and end)"
    },
    "--department": {
        "action": "append",
        "help": "only students of this department; may be repeated",
    },
    "--semester": {"help": "only this semester"},
    "--grade": {"help": "only this grade"},
    "--export-to": {
        "help": "publish all rows as CSV under this folder instead of showing the first ones"
    },
    "--keep": {
        "type": int,
        "default": 2,
        "help": "releases to keep readable (default: %(default)s)",
    },
}

_SUBCOMMANDS: dict[Callable[[Commands], None], tuple[str, ...]] = {
    Commands.load: (
        "exports",
        "warehouse",
        "--format",
        "--run-time",
        "--calendar",
        "--strict",
    ),
    Commands.backfill: ("exports", "warehouse", "--format", "--strict"),
    Commands.reset: ("warehouse", "--calendar"),
    Commands.migrate: ("warehouse", "--calendar", "--strict"),
    Commands.stage_files: ("exports", "warehouse"),
    Commands.stage_records: ("exports", "warehouse"),
    Commands.merge_changes: ("exports", "warehouse"),
    Commands.stream: ("job", "exports", "warehouse", "--format", "--interval"),
    Commands.check: ("exports", "--format"),
    Commands.audit: ("warehouse",),
    Commands.dashboard: (
        "warehouse",
        "output",
        "--department",
        "--semester",
        "--grade",
    ),
    Commands.publish_views: ("warehouse", "database"),
    Commands.sql: ("warehouse", "statement", "--export-to"),
    Commands.query: ("name", "exports", "--export-to"),
    Commands.unused: ("warehouse", "--keep"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rollbook", description="Load and query the enrollment warehouse."
    )
    parser.add_argument(
        "--single-machine",
        action="store_true",
        help="tune Spark for modest data on one machine",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=30,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _SUBCOMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status: 0 on success, 1 on a ``RollbookError``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = build_session(
        settings=SINGLE_MACHINE_SETTINGS if options.single_machine else None
    )
    try:
        options.command(Commands(spark, options))
    except RollbookError as error:
        log.error("%s", error)
        return 1
    return 0
