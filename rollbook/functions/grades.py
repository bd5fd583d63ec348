"""The grading scheme. Matching is exact: ``a`` and ``B `` (with a trailing space) are not valid grades."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades in each reporting band.
GRADE_BANDS = {
    "a": ("A+", "A", "A-"),
    "b": ("B+", "B", "B-"),
    "c": ("C+", "C", "C-"),
}

# The four-point scale in integer tenths, so that sums are exact regardless of aggregation order.
GRADE_TENTHS = {
    "A+": 40,
    "A": 40,
    "A-": 37,
    "B+": 33,
    "B": 30,
    "B-": 27,
    "C+": 23,
    "C": 20,
    "C-": 17,
    "D": 10,
    "F": 0,
}

# Grades that earn course credit.
PASSING_GRADES = (*GRADE_BANDS["a"], *GRADE_BANDS["b"], *GRADE_BANDS["c"], "D", "P")


def in_grade_band(band: str) -> Column:
    return F.col("grade").isin(*GRADE_BANDS[band])


def is_passing() -> Column:
    return F.col("grade").isin(*PASSING_GRADES)


def grade_tenths() -> Column:
    """Return grade points in tenths, or null for a grade without points, such as a withdrawal."""
    cases = " ".join(
        f"WHEN '{grade}' THEN {tenths}" for grade, tenths in GRADE_TENTHS.items()
    )
    return F.expr(f"CASE grade {cases} END")
