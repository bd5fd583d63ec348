"""Column expressions for change detection and length checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.model import Dimension


def tracked_attributes_struct(dimension: Dimension) -> Column:
    """Build a struct of the tracked attributes for change detection. Equal structs mean no change.

    Empty strings are treated as null. Case and whitespace are significant, and a null number differs from 0.
    Values are compared directly, so no change can be missed because of a hash collision.
    """
    fields = [
        f"nullif({name}, '') AS {name}" if dimension.roster.is_text(name) else name
        for name in dimension.tracked
    ]
    return F.expr(f"struct({', '.join(fields)})")


def trimmed_length(column: str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.expr(f"length(rtrim({column}))")
