"""Dictionary-encode string ids as integers, for jobs that repeatedly join and shuffle on the same ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.numbering import number_rows
from rollbook.session import run_concurrently


@dataclass(frozen=True)
class DictionaryEncoder:
    """Holds a materialized value-to-``code`` mapping for each id column. Unlike hashes, codes cannot collide."""

    tables: dict[str, DataFrame]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> DictionaryEncoder:
        numbering_jobs = (
            partial(number_rows, df.select(key).distinct(), "code") for key in keys
        )
        return cls(dict(zip(keys, run_concurrently(df.sparkSession, numbering_jobs))))

    def encode(self, df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
        """Replace all id columns with their codes. Rows with a null or unknown id are dropped."""
        code_columns = {f"{key}_code": key for key in self.tables}
        lookups = (
            Lookup(self.tables[key].toDF(key, code_column), key)
            for code_column, key in code_columns.items()
        )
        return (
            join_lookups(df, *lookups, profile=profile)
            .drop(*self.tables)
            .withColumnsRenamed(code_columns)
        )

    def decode(self, df: DataFrame, key: str) -> DataFrame:
        """Decode the ``key`` column back to ids. Intended for results with one row per code."""
        return (
            df.withColumnRenamed(key, "code")
            .join(self.tables[key], "code")
            .select(df.columns)
        )
