"""A strict CSV reader that splits each file across tasks, even when values contain newlines.

Spark's built-in reader accepts malformed quoting and needs one task per file to parse multiline values. This module
reads files as blocks of lines. A line ends a record if the cumulative quote count at its end is even. Quotes are
counted per block, and a running sum over a file's blocks determines whether each block starts inside a quoted field.

See ``csv_files`` for the dialect. The record terminator is CRLF if the file's header ends in CRLF, and LF otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.model import Table
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.csv_records import RECORD_PATTERN, parse_records
from rollbook.sources.scratch import materialize

MALFORMED_REASON = "malformed CSV"

_HAS_ODD_QUOTE_COUNT = (
    """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
)
_CUMULATIVE_BLOCK_WINDOW = "OVER (PARTITION BY block.file_name ORDER BY block.start)"


def read_strictly(
    spark: SparkSession, path: str | list[str], table: Table
) -> DataFrame:
    """Read files or directories as typed rows. Jobs using them fail on a malformed record and report its location."""
    error_message = F.format_string(
        f"{MALFORMED_REASON} (%s) in record %d of %s",
        "reason",
        "record_no",
        "file_name",
    )
    parsed_df = read_and_validate_records(spark, path, table)
    return parsed_df.filter(
        F.assert_true(F.isnull("reason"), error_message).isNull()
    ).select(table.columns)


def read_and_validate_records(
    spark: SparkSession, path: str | list[str], table: Table
) -> DataFrame:
    """Return the files' records in the ``parse_records`` output format, with the file URI as ``file_name``.

    Record boundaries are ambiguous after a quoting error, so that record is the last one returned for its file.
    """
    lines_df = _read_numbered_lines(spark, path)
    quote_if = "if({}, '\"', '')".format
    balanced_line = F.expr(
        f"concat({quote_if('starts_open')}, value, {quote_if('ends_open')})"
    )
    malformed_df = lines_df.filter(
        ~balanced_line.rlike(RECORD_PATTERN) | F.expr("ends_open AND is_last")
    )
    first_errors_df = materialize(
        malformed_df.groupBy("file_name").agg(F.expr("min(record_no) AS broken_no")),
        "broken-files",
    )
    valid_df = join_lookups(
        lines_df,
        Lookup(first_errors_df, "file_name", "left_anti", "record_no >= broken_no"),
    )

    multiline_text = F.expr(
        "array_join(sort_array(collect_list(struct(block.start, line_no, value))).value, '\\n')"
    )
    records_df = (
        valid_df.filter("NOT starts_open AND NOT ends_open")
        .selectExpr("file_name", "record_no", "value AS raw_text")
        .union(
            valid_df.filter("starts_open OR ends_open")
            .groupBy("file_name", "record_no")
            .agg(multiline_text)
        )
    )
    parsed_df = parse_records(records_df.withColumn("entity", F.lit(table.name)), table)
    rejected_df = first_errors_df.selectExpr(
        "file_name", "broken_no AS record_no", "'quoting' AS reason"
    )
    return parsed_df.drop("entity").unionByName(rejected_df, allowMissingColumns=True)


def count_records(spark: SparkSession, path: str) -> DataFrame:
    """Count each file's non-header records as ``source_records`` without parsing; null if its last quote is unclosed.

    The count is used to reconcile the reader's output, so it is computed independently: lines with an odd number of
    quotes are paired, and line feeds between the lines of a pair do not terminate a record.
    """
    blocks_df = (
        _read_lines(spark, path)
        .groupBy("block")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("max(position) + 1 AS stop"),
            F.expr(
                f"sort_array(collect_list(position) FILTER (WHERE {_HAS_ODD_QUOTE_COUNT})) AS odd"
            ),
        )
    )
    quoted_lines_expr = "aggregate(transform(odd, (position, i) -> (1 - i % 2 * 2) * (stop - position)), 0L, (a, b) -> a + b)"
    block_stats_df = blocks_df.selectExpr(
        "block", "lines", "size(odd) AS turns", f"{quoted_lines_expr} AS inside"
    )
    record_count_expr = f"if((sum(turns) {_CUMULATIVE_BLOCK_WINDOW} - turns) % 2 = 0, lines - inside, inside) AS ends"
    blocks_by_file = block_stats_df.selectExpr(
        "block.file_name", "turns", record_count_expr
    ).groupBy("file_name")
    return blocks_by_file.agg(
        F.expr("if(sum(turns) % 2 = 0, sum(ends) - 1, NULL) AS source_records")
    )


def _read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "struct(_metadata.file_path AS file_name, _metadata.file_block_start AS start) AS block",
        "monotonically_increasing_id() AS position",
        "value",
    )


def _read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return each line with its ``record_no`` and flags for whether it starts and ends inside a quoted field."""
    line_window = "OVER (PARTITION BY block ORDER BY position)"
    quote_parity_df = (
        _read_lines(spark, path)
        .selectExpr("*", f"{_HAS_ODD_QUOTE_COUNT} AS is_odd")
        .selectExpr(
            "*",
            f"row_number() {line_window} AS line_no",
            f"count_if(is_odd) {line_window} % 2 = 1 AS has_turned",
        )
    )
    running_counts_df = quote_parity_df.selectExpr(
        "* EXCEPT (position)", f"count_if(has_turned) {line_window} AS turned"
    )
    lines_df = materialize(running_counts_df, "csv-lines")

    block_stats_df = lines_df.groupBy("block").agg(
        F.expr("count(*) AS lines"),
        F.expr("max(turned) AS turned"),
        F.expr("count_if(is_odd) AS turns"),
        F.expr("bool_or(line_no = 1 AND endswith(value, '\\r')) AS has_return"),
    )
    block_states_df = block_stats_df.selectExpr(
        "*", f"(sum(turns) {_CUMULATIVE_BLOCK_WINDOW} - turns) % 2 = 1 AS begins_open"
    )
    blocks_df = block_states_df.selectExpr(
        "*", "if(begins_open, turned, lines - turned) AS ends"
    ).selectExpr(
        *(
            "block",
            "begins_open",
            f"sum(ends) {_CUMULATIVE_BLOCK_WINDOW} - ends AS records_before",
        ),
        f"first(has_return) {_CUMULATIVE_BLOCK_WINDOW} AS uses_returns",
        f"if(lead(lines) {_CUMULATIVE_BLOCK_WINDOW} IS NULL, lines, 0) AS last_line_no",
    )
    joined_df = join_lookups(
        lines_df, Lookup(materialize(blocks_df, "csv-blocks"), "block")
    )
    return joined_df.selectExpr(
        "*", "begins_open <> has_turned AS ends_open"
    ).selectExpr(
        *(
            "block",
            "block.file_name",
            "line_no",
            "ends_open",
            "ends_open <> is_odd AS starts_open",
        ),
        "records_before + if(begins_open, turned, line_no - turned) + int(ends_open) AS record_no",
        "line_no = last_line_no AS is_last",
        "if(uses_returns AND NOT ends_open AND endswith(value, '\\r'), left(value, length(value) - 1), value) AS value",
    )
