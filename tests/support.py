"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.definitions import get_sql_definition
from rollbook.model import (
    CSV_RECORDS,
    DIMENSIONS,
    ENROLLMENT_CHANGES,
    EXPORTS,
    STUDENT_MERGES,
    Table,
)

SOURCE_TABLES = (
    *EXPORTS,
    *(dim.extracts for dim in DIMENSIONS),
    ENROLLMENT_CHANGES,
    STUDENT_MERGES,
    CSV_RECORDS,
)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using the schema of a model table or a DDL string."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_exports(
    export_dir: Path, rows_by_table: Mapping[Table, Iterable[tuple]]
) -> str:
    """Write each source table as a single Parquet file. Omitted tables are written empty."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table.schema, rows_by_table.get(table, [])),
            export_dir / f"{table.name}.parquet",
        )
    return str(export_dir)


def append_export_file(export_dir: Path, table: Table, rows: Iterable[tuple]) -> Path:
    """Add a Parquet part file to a table's directory and return the file's path."""
    table_dir = export_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so writing to one and renaming it prevents partial reads.
    pq.write_table(make_arrow_table(table.schema, rows), table_dir / "_arriving")
    return (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, optionally selecting columns or SQL expressions first."""
    return Counter(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def run_duckdb_query(data_dir: Path | str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, value types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql_definition(df: DataFrame, query, data_dir: Path | str) -> None:
    """Assert that ``df`` matches the result of running the SQL definition of ``query`` on the tables in ``data_dir``."""
    assert_same_rows(
        df.toArrow(), run_duckdb_query(data_dir, get_sql_definition(query))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        to_tuples(table),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(ours, theirs) -> bool:
    if type(ours) is not type(theirs):
        return False
    return (
        math.isclose(ours, theirs, rel_tol=1e-10, abs_tol=1e-12)
        if isinstance(ours, float)
        else ours == theirs
    )
