"""Parse raw CSV records into typed rows, with a rejection reason for each invalid record.

``from_csv`` accepts unescaped quotes and does not report why it rejects a record, so records are parsed with
regular expressions instead. See ``csv_files`` for the dialect.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.model import CSV_RECORDS, DATE, INT, LONG, TIMESTAMP, Table

# A field is either fully quoted or contains no quotes. Possessive quantifiers keep matching linear on long records.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Required format for each type. A cast alone would accept padded numbers and partial dates, and drop time zones.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}",
}

IS_DATA_RECORD = "record_no <> 1"


def parse_records(records_df: DataFrame, table: Table) -> DataFrame:
    """Parse the records of one entity, skipping each file's header.

    The result has the raw record columns, the table's columns, and ``reason``: null for a valid record, otherwise
    the first failed check (``quoting``, ``field_count`` or ``value``).
    """
    entity_df = records_df.filter(f"entity = '{table.name}' AND {IS_DATA_RECORD}")
    raw_text = F.col("raw_text")
    fields = F.when(
        raw_text.rlike(RECORD_PATTERN),
        F.regexp_extract_all(
            F.concat(F.lit(","), raw_text), F.lit(f",({_FIELD_PATTERN})")
        ),
    )
    # Exploding a one-element array prevents the optimizer from inlining the regex match into every field reference.
    tokenized_df = entity_df.withColumn("fields", F.explode(F.array(fields)))

    parsed_cols = []
    invalid_conditions = [F.lit(False)]
    for position, field in enumerate(table.schema):
        value = raw_value = _unquote_field(f"get(fields, {position})")
        if field.dataType in _TYPE_PATTERNS:
            value = F.when(
                raw_value.rlike(rf"\A{_TYPE_PATTERNS[field.dataType]}\z"),
                raw_value.try_cast(field.dataType),
            )
            invalid_conditions.append(raw_value.isNotNull() & value.isNull())
        parsed_cols.append(value.alias(field.name))

    reason = (
        F.when(F.isnull("fields"), "quoting")
        .when(F.size("fields") != len(parsed_cols), "field_count")
        .when(reduce(or_, invalid_conditions), "value")
    )
    return tokenized_df.select(
        *CSV_RECORDS.columns, *parsed_cols, reason.alias("reason")
    )


def _unquote_field(field_expr: str) -> Column:
    content_expr = f"substring({field_expr}, 2, length({field_expr}) - 2)"
    return F.expr(
        f"""if(startswith({field_expr}, '"'), replace({content_expr}, '""', '"'), nullif({field_expr}, ''))"""
    )
