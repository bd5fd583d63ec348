"""Shared analytics input: deduplicated enrollments enriched with attributes from the current rosters."""

from pyspark.sql import DataFrame

from rollbook.model import Dimension
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.screening import members


def member_lookup(
    roster: DataFrame, dimension: Dimension, *columns: str, where: str = "true"
) -> Lookup:
    """Build an inner-join lookup that adds ``columns`` from the valid dimension members matching ``where``."""
    return Lookup(
        members(roster, dimension).filter(where).selectExpr(dimension.key, *columns),
        dimension.key,
    )


def sign_ups(enrollments: DataFrame, *lookups: Lookup) -> DataFrame:
    """Deduplicate enrollments and join the lookups. Deduplicating first lets the joins shuffle only needed columns."""
    return join_lookups(enrollments.distinct(), *lookups, profile=enrollments)
