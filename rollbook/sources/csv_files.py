"""Lossless CSV reading and writing.

The dialect is UTF-8 with a header, ISO dates and quotes escaped by doubling. An unquoted empty field is null and a
quoted one is an empty string. Whitespace is preserved and backslash is not an escape character.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark only distinguishes quoted from unquoted empty fields when ``nullValue`` is non-empty. This sentinel consists
# of Unicode noncharacters, which are reserved for internal use.
_NULL_MARKER = "\ufdd0\uffff\ufdd1"


def read_options(multiline: bool = True) -> dict[str, str]:
    """Return strict reader options: fields map by position, and a malformed record fails the job that parses it.

    Multiline parsing limits parallelism to one task per file. Disable ``multiline`` for large files without embedded
    newlines so that Spark can split them across tasks.
    """
    return {
        **_DIALECT,
        "multiLine": str(multiline).lower(),
        "nullValue": _NULL_MARKER,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or a directory of CSV files, skipping each file's header."""
    return spark.read.schema(schema).options(**read_options(multiline)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files, one per partition, each with a header."""
    df.write.options(**_DIALECT).csv(path)
