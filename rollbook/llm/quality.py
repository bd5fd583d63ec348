"""Rule-based quality filtering at the document and host level.

Two base rules reject a document outright: too few words and too many repeated words. The other rules are too noisy
for that, since good sites also contain tables and code. A failure of any rule counts towards the host's failure
rate. That rate is shrunk towards the corpus rate using a beta prior fitted to all hosts, so a small host is not
rejected over a few bad pages. If the smoothed rate is too high, all of the host's documents are rejected.

Signals are computed per row. Only per-host counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import join_on_row_key, pack_with_row_key, unpack_rows
from rollbook.llm.text import WORD_PATTERN, split_lines, null_to_empty, split_words
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds on the fitted prior's effective sample size, in documents.
_LEAST_STRENGTH, _MOST_STRENGTH = 5.0, 1000.0

# Identical trigrams are adjacent after sorting, and each matching pair contributes six word positions.
_REPEATED_WORDS_SQL = """
    if(n_words = 0, 0, size(array_distinct(flatten(transform(
        filter(sequence(1, n_words), i ->
            triples[i].w3 = triples[i - 1].w3 AND triples[i].w2 = triples[i - 1].w2
            AND triples[i].w1 = triples[i - 1].w1),
        i -> sequence(triples[i].place, triples[i].place + 2)
            || sequence(triples[i - 1].place, triples[i - 1].place + 2)
    )))))
"""


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 12)
    max_host_failure_rate: float = 0.5

    def base_failures(self) -> dict[str, Column]:
        word_count = F.col("n_words")
        return {
            "few_words": word_count < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * word_count,
        }

    def failures(self) -> dict[str, Column]:
        word_count, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return self.base_failures() | {
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * word_count,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_duplicate_line_share * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * word_count, max_length * word_count
            ),
        }


DEFAULT_RULES = QualityRules()


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and effective sample size (``strength``, in documents)."""

    mean: float
    strength: float

    def shrink(self, failure_count: Column, document_count: Column) -> Column:
        return (failure_count + self.mean * self.strength) / (
            document_count + self.strength
        )


def evaluate_quality(
    documents: DataFrame,
    host_column: str = "source",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per document with its ``doc_id``, quality signals, and ``base_failed`` and ``kept`` flags.

    ``failed_rules``, ``host``, the smoothed ``host_failure_rate`` and ``host_rejected`` explain each decision.

    Null and empty texts have no words and fail. Documents with a null host are excluded from the host statistics
    and can only be rejected by the base rules. Duplicate rows are evaluated and counted separately, null ids are
    preserved, and a value exactly at a threshold passes. Texts are never truncated and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return _compute_verdicts(pack_with_row_key(documents), host_column, rules).drop(
        "row_key"
    )


def drop_low_quality(
    documents: DataFrame,
    host_column: str = "source",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their original columns."""
    rows = pack_with_row_key(documents)
    rejected_keys = materialize(
        _compute_verdicts(rows, host_column, rules)
        .filter("NOT kept")
        .select("row_key"),
        "low-quality",
    )
    return unpack_rows(join_on_row_key(rows, rejected_keys, "left_anti"))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the per-host ``documents`` and ``failures`` counts by the method of moments.

    The more overdispersed the hosts' failure rates are, the weaker the prior.
    """
    n_hosts, n_documents, n_failures, sum_squared_sizes, weighted_squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    mean = n_failures / n_documents if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == n_documents or mean in (0, 1):
        return BetaPrior(mean, _MOST_STRENGTH)
    overdispersion = (weighted_squared_rates - n_failures * mean) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    correlation = overdispersion / (
        n_documents - sum_squared_sizes / n_documents - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MOST_STRENGTH
    return BetaPrior(mean, min(max(strength, _LEAST_STRENGTH), _MOST_STRENGTH))


def _compute_verdicts(
    rows: DataFrame, host_column: str, rules: QualityRules
) -> DataFrame:
    signals = materialize(
        _compute_signals(rows, host_column), "quality-signals"
    ).withColumns(
        {
            "base_failed": F.size(_failed_rule_names(rules.base_failures())) > 0,
            "failed_rules": _failed_rule_names(rules.failures()),
        }
    )
    aggregations = (
        F.expr("count(*) AS documents"),
        F.expr("count_if(size(failed_rules) > 0) AS failures"),
    )
    host_counts = materialize(
        signals.filter("host IS NOT NULL").groupBy("host").agg(*aggregations),
        "host-failures",
    )
    smoothed_rate = fit_prior(host_counts).shrink(F.col("failures"), F.col("documents"))
    signals_with_rate = join_lookups(
        signals,
        Lookup(
            host_counts.select("host", smoothed_rate.alias("host_failure_rate")),
            "host",
            "left",
        ),
    )
    is_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return signals_with_rate.withColumn("host_rejected", is_rejected).selectExpr(
        *(
            "row_key",
            "doc_id",
            *SIGNALS,
            "base_failed",
            "NOT (base_failed OR host_rejected) AS kept",
        ),
        *(
            "array_join(failed_rules, ',') AS failed_rules",
            "host",
            "host_failure_rate",
            "host_rejected",
        ),
    )


def _failed_rule_names(failure_conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )


def _compute_signals(rows: DataFrame, host_column: str) -> DataFrame:
    text = F.col("original.text")
    word_count = F.size("words")
    tokenized_rows = rows.select(
        "row_key",
        "original.doc_id",
        F.col("original")[host_column].alias("host"),
        split_words(text).alias("words"),
        F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(null_to_empty(text), F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    # The last three trigrams are padded with nulls, so they never match another trigram.
    shifted_words = (
        F.slice("words", offset, word_count).alias(f"w{offset}") for offset in (1, 2, 3)
    )
    trigrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(0), word_count).alias("place"))
    )
    return tokenized_rows.withColumns(
        {"n_words": word_count, "triples": trigrams}
    ).selectExpr(
        *(
            "row_key",
            "doc_id",
            "host",
            "bigint(n_words) AS n_words",
            "bigint(n_symbols) AS n_symbols",
        ),
        "bigint(length(array_join(words, ''))) AS word_chars",
        "size(lines) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_REPEATED_WORDS_SQL}) AS n_repeat_words",
    )
