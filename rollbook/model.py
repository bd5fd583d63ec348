"""The data model: column types, length limits and required columns for every source and warehouse table.

Schemas are always declared here and never inferred from files.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

ID = VarcharType(50)
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with a name and typed columns. The first column is the table's key."""

    name: str
    types: Mapping[str, DataType]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @cached_property
    def widths(self) -> dict[str, int]:
        """The maximum length of each VARCHAR column."""
        return {
            name: dtype.length
            for name, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }

    @cached_property
    def schema(self) -> StructType:
        """The Spark schema. Length limits are omitted so that values exceeding them can be read and reported."""
        spark_types = {
            name: TEXT if name in self.widths else dtype
            for name, dtype in self.types.items()
        }
        return StructType(
            [StructField(name, dtype) for name, dtype in spark_types.items()]
        )

    @cached_property
    def staging(self) -> Table:
        """The warehouse staging table, with the same column types and no required columns."""
        return Table(f"stg_{self.name}", self.types)

    def is_text(self, column: str) -> bool:
        return self.schema[column].dataType == TEXT


VALIDITY_COLUMNS = {"effective_date": DATE, "expiry_date": DATE, "is_current": BOOLEAN}
AUDIT_COLUMNS = {"is_active": BOOLEAN, "created_at": TIMESTAMP, "updated_at": TIMESTAMP}


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension loaded from full snapshots of one source table, ``roster``.

    With ``keeps_history``, a change creates a new version (SCD Type 2); otherwise it overwrites the row (SCD Type 1).
    ``untracked`` attributes are stored but excluded from change detection.
    """

    role: str
    roster: Table
    keeps_history: bool = True
    untracked: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.roster.key

    @property
    def surrogate_key(self) -> str:
        return f"{self.role}_sk"

    @property
    def attributes(self) -> list[str]:
        return self.roster.columns[1:]

    @property
    def tracked(self) -> list[str]:
        return [name for name in self.attributes if name not in self.untracked]

    @property
    def current(self) -> str:
        """The SQL predicate that selects the current row for each natural key."""
        return "is_current" if self.keeps_history else "true"

    @cached_property
    def table(self) -> Table:
        """The warehouse dimension table."""
        validity_columns = VALIDITY_COLUMNS if self.keeps_history else {}
        required_dates = ("effective_date",) if self.keeps_history else ()
        return Table(
            f"dim_{self.roster.name}",
            {
                self.surrogate_key: LONG,
                **self.roster.types,
                **validity_columns,
                **AUDIT_COLUMNS,
            },
            required=(self.surrogate_key, *self.roster.required, *required_dates),
        )

    @cached_property
    def extracts(self) -> Table:
        """The table of historical source snapshots, with each row's extract date."""
        return Table(
            f"{self.role}_extracts", {**self.roster.types, "extract_date": DATE}
        )

    @cached_property
    def rejects(self) -> Table:
        """The table of source rows rejected by each load."""
        return Table(
            f"rejected_{self.roster.name}",
            {**self.roster.types, "loaded_at": TIMESTAMP, "reason": TEXT},
        )

    @cached_property
    def archive(self) -> Table:
        """The archive of merged snapshots and the release that loaded each, replayed when a snapshot arrives late."""
        return Table(
            f"delivered_{self.roster.name}",
            {**self.roster.types, "loaded_at": TIMESTAMP, "release": INT},
        )


DEPARTMENTS = Table(
    "departments",
    {"department_id": ID, "department_name": VarcharType(100)},
    required=("department_id", "department_name"),
)
COURSES = Table(
    "courses",
    {
        "course_id": ID,
        "course_name": VarcharType(200),
        "credits": INT,
        "department_id": ID,
    },
    required=("course_id", "course_name"),
)
INSTRUCTORS = Table(
    "instructors",
    {"instructor_id": ID, "instructor_name": VarcharType(200), "department_id": ID},
    required=("instructor_id", "instructor_name"),
)
STUDENTS = Table(
    "students",
    {
        "student_id": ID,
        "first_name": VarcharType(100),
        "last_name": VarcharType(100),
        "gender": VarcharType(20),
        "dob": DATE,
        "email": VarcharType(200),
        "department_id": ID,
    },
    required=("student_id",),
)
ENROLLMENTS = Table(
    "enrollments",
    {
        "enrollment_id": ID,
        "student_id": ID,
        "course_id": ID,
        "instructor_id": ID,
        "enrollment_date": DATE,
        "semester": VarcharType(100),
        "grade": VarcharType(10),
    },
    required=(
        "enrollment_id",
        "student_id",
        "course_id",
        "instructor_id",
        "enrollment_date",
    ),
)
EXPORTS = (DEPARTMENTS, COURSES, INSTRUCTORS, STUDENTS, ENROLLMENTS)

ENROLLMENT_CHANGES = Table(
    "enrollment_changes",
    {
        "change_id": LONG,
        "op": TEXT,
        "changed_at": TIMESTAMP,
        "logged_at": TIMESTAMP,
        **ENROLLMENTS.types,
    },
)
STUDENT_MERGES = Table(
    "student_merges",
    {"old_student_id": TEXT, "new_student_id": TEXT, "merged_on": DATE},
)
CSV_RECORDS = Table(
    "csv_records",
    {"file_name": TEXT, "record_no": LONG, "entity": TEXT, "raw_text": TEXT},
)

DEPARTMENT = Dimension("department", DEPARTMENTS, keeps_history=False)
COURSE = Dimension("course", COURSES)
INSTRUCTOR = Dimension("instructor", INSTRUCTORS)
STUDENT = Dimension("student", STUDENTS, untracked=("dob",))
DIMENSIONS = (DEPARTMENT, COURSE, INSTRUCTOR, STUDENT)

# Dimensions referenced directly by the fact table. Departments are joined through any of them.
FACT_DIMENSIONS = (COURSE, INSTRUCTOR, STUDENT)

_CALENDAR_TYPES = {
    "date_sk": INT,
    "date": DATE,
    "day": INT,
    "month": INT,
    "year": INT,
    "quarter": INT,
    "day_of_week": INT,
    "day_name": VarcharType(10),
    "month_name": VarcharType(10),
    "is_weekend": BOOLEAN,
    "fiscal_year": INT,
    "fiscal_quarter": INT,
}
CALENDAR = Table("dim_date", _CALENDAR_TYPES, required=tuple(_CALENDAR_TYPES))

FACTS = Table(
    "fact_enrollments",
    {
        "enrollment_sk": LONG,
        "enrollment_id": ID,
        "student_sk": LONG,
        "course_sk": LONG,
        "instructor_sk": LONG,
        "date_sk": INT,
        "enrollment_date": DATE,
        "semester": VarcharType(100),
        "grade": VarcharType(10),
        "credits": INT,
        "created_at": TIMESTAMP,
    },
    required=(
        "enrollment_sk",
        "enrollment_id",
        "student_sk",
        "course_sk",
        "instructor_sk",
        "date_sk",
    ),
)
FACT_REJECTS = Table("rejected_enrollments", {**ENROLLMENTS.types, "reason": TEXT})

STAGING_TABLES = tuple(table.staging for table in EXPORTS)
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), CALENDAR, FACTS)
REJECTS_BY_TABLE = {
    **{dimension.table: dimension.rejects for dimension in DIMENSIONS},
    FACTS: FACT_REJECTS,
}
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES, *REJECTS_BY_TABLE.values())

# Tables created by ad hoc jobs: facts quarantined by a migration, facts joined to point-in-time dimension versions,
# and the rows of each strictly loaded extract by the first validation rule they fail (null for valid rows).
UNDATED_FACTS = "facts_without_date_key"
FACTS_AS_OF = "fact_enrollments_as_of"
EXTRACT_VERDICTS = "extract_verdicts"
# The latest change applied by the CDC stream to each enrollment id since the fact table was rebuilt.
SYNCED_CHANGES = "synced_changes"
# The key, credits and number of copies of each course that facts may reference.
COURSE_KEYS = "course_keys"
AUXILIARY_TABLES = (
    UNDATED_FACTS,
    FACTS_AS_OF,
    EXTRACT_VERDICTS,
    COURSE_KEYS,
    *(dimension.archive.name for dimension in DIMENSIONS),
)
