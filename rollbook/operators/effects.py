"""Fit additive effects of several id columns on a value, such as student and course effects on a grade."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import (
    Lookup,
    JoinStrategy,
    choose_join_strategies,
    join_lookups,
)
from rollbook.sources.scratch import materialize

# Sweeps within a query reuse the shuffled observations. Materializing the effects periodically keeps plans small.
_SWEEPS_PER_QUERY = 3


def fit_effects(
    observations: DataFrame, priors: Mapping[str, float], sweeps: int
) -> dict[str, DataFrame]:
    """Model the ``value`` column as a sum of one effect per id column, using backfitting initialized at zero.

    Each sweep updates the id columns in the order of ``priors``. An id's effect is the sum of its partial residuals
    divided by its row count plus the prior, so the prior shrinks the effects of rare ids towards zero.
    Returns a DataFrame of ids and their ``effect`` for each id column. ``observations`` is scanned many times and
    should be materialized.
    """
    effects: dict[str, DataFrame] = {}
    strategies: dict[str, JoinStrategy] = {}

    def refit(key: str) -> DataFrame:
        other_effects = {
            other_key: table for other_key, table in effects.items() if other_key != key
        }
        without_strategy = {
            other_key: table
            for other_key, table in other_effects.items()
            if other_key not in strategies
        }
        strategies.update(choose_join_strategies(observations, without_strategy))
        df = observations.filter(f"{key} IS NOT NULL")
        for lookup in _effect_lookups(other_effects):
            df = strategies[lookup.key].join(df, lookup)
        return df.groupBy(key).agg(
            F.expr(
                f"sum(value - ({_total_effect_expr(other_effects)})) / (count(*) + {priors[key]}D) AS effect"
            )
        )

    # Materialize the first sweep's effects so that their actual sizes determine the strategies for all later joins.
    for key in priors:
        effects[key] = materialize(refit(key), "effects")
    for sweep in range(1, sweeps):
        should_materialize = sweep % _SWEEPS_PER_QUERY == 0 and sweep < sweeps - 1
        for key_index, key in enumerate(priors):
            # The next sweep starts by refitting the first effect, so that one need not be materialized.
            effects[key] = (
                materialize(refit(key), "effects")
                if should_materialize and key_index
                else refit(key)
            )
    return effects


def with_total_effect(
    df: DataFrame, effects: Mapping[str, DataFrame], profile: DataFrame | None = None
) -> DataFrame:
    """Add ``total_effect``, the sum of the effects of the row's ids. Null or unseen ids contribute zero."""
    joined = join_lookups(df, *_effect_lookups(effects), profile=profile)
    return joined.selectExpr(
        *df.columns, f"{_total_effect_expr(effects)} AS total_effect"
    )


def _effect_lookups(effects: Mapping[str, DataFrame]) -> list[Lookup]:
    return [
        Lookup(table.toDF(key, f"{key}_effect"), key, "left")
        for key, table in effects.items()
    ]


def _total_effect_expr(keys: Iterable[str]) -> str:
    return " + ".join(f"coalesce({key}_effect, 0D)" for key in keys) or "0D"
