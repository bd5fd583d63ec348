"""Small DataFrames built from Python literals, such as load reports.

Avoids ``createDataFrame``, which would start Python workers and give the optimizer no size statistics.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL ``schema`` such as ``name string, total bigint``."""
    sql_args = {
        "rows": json.dumps(list(rows), default=str),
        "type": f"array<struct<{schema}>>",
    }
    return spark.sql("SELECT inline(from_json(:rows, :type))", sql_args)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(empty_query(schema))


def empty_query(schema: StructType) -> str:
    columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {columns} WHERE false"
