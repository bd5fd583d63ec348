"""Small test exports with a high rate of edge cases and data quality issues.

All names, addresses and corrupt records are synthetic.
"""

import random
from datetime import date, datetime, timedelta

from rollbook.model import (
    CSV_RECORDS,
    DIMENSIONS,
    ENROLLMENT_CHANGES,
    ENROLLMENTS,
    EXPORTS,
    STUDENT_MERGES,
    Dimension,
    Table,
)

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " padded ",
        "NULL",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#note",
    ),
    *(
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ),
]
EXTRACT_DATES = [
    date(2025, 12, 31),
    date(2026, 1, 31),
    date(2026, 2, 1),
    date(2026, 6, 15),
    date(2026, 11, 2),
]

_PREFIXES = {
    "department": "DEP-0",
    "course": "CRS-",
    "instructor": "INS-",
    "student": "STU-",
}
_SIZES = {"department": 6, "course": 16, "instructor": 9, "student": 45}
_MALFORMED_FIELDS = [
    '"open',
    'mid"dle',
    '"a"b',
    '""',
    " 3",
    "3.0",
    "+7",
    "-0",
    "2147483648",
    "2026-02-30",
    "2026-1-1",
]


def generate_edge_case_exports(seed: int) -> dict[Table, list[tuple]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    tables = {}
    for dimension in DIMENSIONS:
        tables[dimension.extracts], tables[dimension.roster] = generator.roster_history(
            dimension
        )
    tables[ENROLLMENTS] = generator.with_repeats(
        [generator.row(ENROLLMENTS) for _ in range(2500)] + [(None,) * 7]
    )
    tables[ENROLLMENT_CHANGES] = generator.with_repeats(
        [generator.change(3 * i) for i in range(400)]
    )
    tables[STUDENT_MERGES] = generator.with_repeats(generator.merges())
    tables[CSV_RECORDS] = [
        record
        for table in EXPORTS
        for record in generator.records(table, tables[table][:150])
    ]
    return tables


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.chance.choice(
            [None, *edge_cases]
            if self.chance.random() < edge_case_rate
            else typical_values
        )

    def value(self, column: str):
        role = column.removesuffix("_id")
        if role in _PREFIXES:
            ids = self.ids(role)
            hot_keys = [ids[0]] * (len(ids) // 2)
            return self.mostly(
                ids + hot_keys, ["", "unknown", ids[0].lower(), ids[0] + " "], 0.08
            )
        dates = [
            date(2026, 1, 1) + timedelta(days=offset)
            for offset in (*range(0, 365, 11), 30, 31, 165, 211, 364)
        ]
        typical_values, edge_cases = {
            "enrollment_id": ([f"ENR-{i}" for i in range(1500)], [""]),
            "enrollment_date": (
                dates,
                [
                    date(2025, 12, 31),
                    date(2027, 1, 1),
                    date(1500, 3, 1),
                    date(2024, 2, 29),
                ],
            ),
            "semester": (
                ["2026 Spring", "2026 Spring", "2026 Autumn"],
                ["", "2026 SPRING", "s" * 101],
            ),
            "grade": (
                "A+ A A- B+ B B B B- C+ C C- D F P W".split(),
                ["", "a", "B ", "B\n", "C" + " " * 12, "x" * 11],
            ),
            "credits": ([1, 2, 3, 3, 4, 5], [0, -3, 2**31 - 1, -(2**31)]),
            "dob": (
                [date(year, 12, 31) for year in (1991, 1992, 2001, 2002, 2006, 2007)],
                [date.min, date.max],
            ),
            "email": (
                [f"{prefix}{i}@example.org" for i in range(40) for prefix in "sS"],
                ["", "n/a", "\xe9@x", "\xc9@x"],
            ),
            "gender": (["woman", "man"], ["", "Woman"]),
        }.get(
            column,
            (
                ["Ash", "ash", "Birch", "Cedar", *EDGE_CASE_STRINGS[:2]],
                EDGE_CASE_STRINGS,
            ),
        )
        return self.mostly(typical_values, edge_cases)

    def ids(self, role: str) -> list[str]:
        return [f"{_PREFIXES[role]}{i}" for i in range(1, _SIZES[role] + 1)]

    def row(self, table: Table) -> tuple:
        return tuple(self.value(column) for column in table.columns)

    def altered(self, table: Table, row: tuple) -> tuple:
        column_index = self.chance.randrange(1, len(row))
        return (
            *row[:column_index],
            self.value(table.columns[column_index]),
            *row[column_index + 1 :],
        )

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.chance.choices(rows, k=len(rows) // 4)
        return self.chance.sample(rows_with_duplicates, len(rows_with_duplicates))

    def roster_history(self, dimension: Dimension) -> tuple[list[tuple], list[tuple]]:
        """Generate the dated extracts and the current roster. Every other extract contains only valid rows."""
        table = dimension.roster
        current_rows = [
            (key, *self.row(table)[1:])
            for key in [*self.ids(dimension.role), "", *EDGE_CASE_STRINGS[-2:]]
        ]
        snapshots = []
        for i in range(len(EXTRACT_DATES) + 1):
            current_rows = [
                self.altered(table, row) if self.chance.random() < 0.5 else row
                for row in current_rows
            ]
            rows = [row for row in current_rows if self.chance.random() < 0.85]
            if i % 2:
                conflicting_rows = [
                    self.altered(table, row)
                    for row in rows[1:]
                    if self.chance.random() < 0.1
                ]
                rows += [
                    *conflicting_rows,
                    (None,) * len(table.columns),
                    ("w" * 51, *current_rows[0][1:]),
                ]
            else:
                rows = [row for row in rows if None not in row[: len(table.required)]]
            snapshots.append(self.with_repeats(rows))
        return [
            (*row, day) for day, rows in zip(EXTRACT_DATES, snapshots) for row in rows
        ], snapshots[-1]

    def change(self, change_id: int) -> tuple:
        # The range includes a timestamp in the North American daylight saving time gap.
        changed_at = datetime(2026, 3, 7, 2, 30) + timedelta(
            hours=self.chance.randrange(0, 72, 3)
        )
        delay = self.chance.choice(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        op = self.chance.choice("IIIUUUUDDdX")
        key = self.mostly(
            [f"ENR-{i}" for i in range(1460, 1540)] + ["ENR-1"] * 30, [""], 0.05
        )
        return (
            change_id,
            op,
            changed_at,
            changed_at + delay,
            key,
            *((None,) * 6 if op == "D" else self.row(ENROLLMENTS)[1:]),
        )

    def merges(self) -> list[tuple]:
        dates = [None, date(2026, 1, 1), date(2026, 1, 2)]
        random_merges = [
            (
                self.value("student_id"),
                self.value("student_id"),
                self.chance.choice(dates),
            )
            for _ in range(30)
        ]
        chained_merges = [(f"OLD-{i}", f"OLD-{i + 1}", None) for i in range(37)]
        cyclic_merges = [(f"LOOP-{i}", f"LOOP-{(i + 1) % 3}", None) for i in range(5)]
        return [
            *random_merges,
            *chained_merges,
            *cyclic_merges,
            ("unknown", "OLD-30", None),
        ]

    def records(self, table: Table, rows: list[tuple]) -> list[tuple]:
        lines = [
            ",".join(table.columns),
            "",
            *(self.record(row) for row in rows),
            ",".join(table.columns),
        ]
        csv_records = [
            (f"{table.name}.csv", number, table.name, line)
            for number, line in enumerate(lines, start=1)
        ]
        return [*csv_records, (f"{table.name}.notes", 2, table.name.upper(), lines[2])]

    def record(self, row: tuple) -> str:
        fields = []
        for value in row:
            text = "" if value is None else str(value)
            if (
                value == ""
                or set(text) & set('",')
                or (value is not None and self.chance.random() < 0.2)
            ):
                text = '"' + text.replace('"', '""') + '"'
            fields.append(
                self.chance.choice(_MALFORMED_FIELDS)
                if self.chance.random() < 0.08
                else text
            )
        return ",".join(
            self.chance.choice([fields] * 12 + [fields[:-1], [*fields, ""]])
        )
