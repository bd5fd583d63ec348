"""Detect secrets using three fixed patterns and a scan for high-entropy strings.

A candidate is a long run of characters typically used in keys. Candidates that do not match the allow-list are
scanned with one sliding window per character class. The window tracks per-character counts and the sum of
``c * log2(c)`` over them. Each step updates two counts and adjusts the sum, so Shannon entropy is computed
incrementally. The whole candidate is reported if any window contains only characters of the class and meets its
entropy threshold.

Matches are evaluated before the shuffle. Only their lengths are shuffled, never the secrets themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import pack_with_row_key
from rollbook.llm.text import null_to_empty


class SecretPattern(NamedTuple):
    """A regex whose full match is reported as a span if capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An ``alphabet`` with its sliding ``window`` size and inclusive entropy threshold (``min_bits`` per character)."""

    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=8),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
ENTROPY = "entropy"

CHARACTER_CLASSES = (
    CharacterClass(ascii_letters + digits + "+/_-", 24, 4.0),
    # For keys shorter than the window above. Both thresholds are about 7/8 of their window's maximum entropy.
    CharacterClass(ascii_letters + digits + "+/_-", 20, 3.8),
    CharacterClass(ascii_uppercase + digits, 20, 3.5),
    CharacterClass(hexdigits, 24, 3.1),
)

_WORD_OR_NUMBER = (
    "(?:[A-Z]{2,}+[0-9]*+|[A-Za-z][a-z]*+(?:[A-Z][a-z]++)*+[0-9]*+|[0-9]++)"
)

# Common false positives: paths or identifiers made of words and numbers, UUIDs, placeholders, and alphabet sequences.
ALLOW_LIST = (
    rf"\A[+/_-]*+(?:{_WORD_OR_NUMBER}(?:[+/_-]++|\z))*+\z",
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    "(?i:example|sample|placeholder|changeme|redacted|xxxxxx)",
    "(?i:abcdefgh|01234567)",
)


def find_secrets(
    documents: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans of the same kind do not overlap.
    Spans are sorted by start, then by pattern order. Entropy candidates containing a match for any ``allow_list``
    regex are skipped; base pattern matches are never suppressed. An assignment span covers the keyword and value.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows each produce a row, null ids
    are preserved, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    combined_alphabet = "".join(
        sorted({char for char_class in char_classes for char in char_class.alphabet})
    )
    patterns = (
        *BASE_PATTERNS,
        SecretPattern(
            ENTROPY,
            _char_run_pattern(
                combined_alphabet, min(char_class.window for char_class in char_classes)
            ),
        ),
    )

    match, kind = F.col("match"), F.col("kind")
    is_candidate = kind == ENTROPY
    for allow_regex in allow_list:
        is_candidate &= ~match.rlike(allow_regex)
    symbol_columns = {
        f"symbols_{index}": _alphabet_indices(match, is_candidate, char_class)
        for index, char_class in enumerate(char_classes)
    }
    has_high_entropy = F.lit(False)
    for name, char_class in zip(symbol_columns, char_classes):
        has_high_entropy |= _has_high_entropy_window(F.col(name), char_class)

    is_secret = has_high_entropy
    for pattern in BASE_PATTERNS:
        value = F.regexp_extract(match, pattern.regex, pattern.group)
        is_secret |= (kind == pattern.kind) & (F.length(value) >= pattern.min_length)
    secret_length = F.when(is_secret, F.length(match))

    evaluated_matches = (
        _extract_matches(pack_with_row_key(documents), patterns)
        .withColumns(symbol_columns)
        .withColumn("length", secret_length)
    )
    match_lengths = evaluated_matches.select(
        "row_key", "doc_id", "rank", "kind", "number", "advance", "length"
    ).repartition("row_key")
    match_offsets = match_lengths.selectExpr(
        "*", "sum(advance) OVER (PARTITION BY row_key, rank ORDER BY number) AS stop"
    )
    sorted_spans_sql = "sort_array(collect_list(struct(stop - length AS start, rank, kind, stop)) FILTER (WHERE length > 0))"
    output_spans_sql = f"transform({sorted_spans_sql}, s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.stop)) AS spans"
    return (
        match_offsets.groupBy("row_key", "doc_id")
        .agg(F.expr(output_spans_sql))
        .drop("row_key")
    )


def _char_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(alphabet)}]{{{min_length},}}"


def _extract_matches(rows: DataFrame, patterns: Sequence[SecretPattern]) -> DataFrame:
    """Return one row per match, where ``advance`` is its end offset relative to the end of the pattern's previous match.

    A document with no matches produces one row with null match columns.
    """
    text = F.col("text")
    rows_with_matches = rows.select(
        "row_key", "original.doc_id", null_to_empty("original.text").alias("text")
    ).withColumns(
        {
            pattern.kind: F.regexp_extract_all(text, F.lit(pattern.regex), 0)
            for pattern in patterns
        }
    )

    def build_match_structs(rank: int, pattern: SecretPattern) -> Column:
        matches = F.col(pattern.kind)
        match_count = F.size(pattern.kind)
        return F.transform(
            F.when(
                match_count > 0, F.slice(F.split(text, pattern.regex), 1, match_count)
            ).otherwise(F.array()),
            lambda gap, index: F.struct(
                F.lit(rank).alias("rank"),
                F.lit(pattern.kind).alias("kind"),
                index.alias("number"),
                matches[index].alias("match"),
                (F.length(gap) + F.length(matches[index])).alias("advance"),
            ),
        )

    all_matches = F.concat(
        *(build_match_structs(rank, pattern) for rank, pattern in enumerate(patterns))
    )
    return rows_with_matches.select("row_key", "doc_id", F.inline_outer(all_matches))


def _alphabet_indices(
    match: Column, is_candidate: Column, char_class: CharacterClass
) -> Column:
    """Map each character to its one-based alphabet index, or 0 if it is not in the alphabet.

    Returns null if the match is not a candidate or has no run of alphabet characters long enough to fill a window.
    """
    indices = F.transform(
        F.split(match, ""), lambda char: F.instr(F.lit(char_class.alphabet), char)
    )
    return F.when(
        is_candidate
        & match.rlike(_char_run_pattern(char_class.alphabet, char_class.window)),
        indices,
    )


def _has_high_entropy_window(symbols: Column, char_class: CharacterClass) -> Column:
    # Entropy is log2(window_size) - total / window_size. The total is fixed-point to avoid floating-point drift.
    window_size, scale = char_class.window, 1 << 32
    terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window_size + 1)
    ]
    term_lookup = F.array(*(F.lit(value).cast("long") for value in terms))
    max_total = round(
        (math.log2(window_size) - char_class.min_bits) * window_size * scale
    )

    def is_high_entropy(state: Column) -> Column:
        return (state["counts"][0] == 0) & (state["total"] <= max_total)

    def slide_window(state: Column, position: Column) -> Column:
        incoming = symbols[position]
        outgoing = F.coalesce(F.get(symbols, position - window_size), F.lit(0))
        incoming_count = state["counts"][incoming]
        outgoing_count = state["counts"][outgoing]

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                F.when(symbol == incoming, count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count)
            )

        total = (
            state["total"]
            + term_lookup[incoming_count + 1]
            - term_lookup[incoming_count]
            + term_lookup[outgoing_count - 1]
            - term_lookup[outgoing_count]
        )
        next_state = F.struct(
            F.transform(state["counts"], update_count).alias("counts"),
            total.alias("total"),
        )
        return F.when(is_high_entropy(state) | (incoming == outgoing), state).otherwise(
            next_state
        )

    # Prefill the window with out-of-alphabet characters so it cannot match until it is fully inside the string.
    initial_state = F.struct(
        F.lit([window_size] + [0] * len(char_class.alphabet)).alias("counts"),
        term_lookup[window_size].alias("total"),
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.array_size(symbols) - 1),
        initial_state,
        slide_window,
        is_high_entropy,
    )
