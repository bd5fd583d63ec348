"""Exact near-duplicate line removal across a corpus.

Lines with identical word sets are deduplicated first. A similarity self-join on the distinct sets then generates
candidate pairs, which are verified against the actual words.

One earlier match is enough to remove a line, so each line is first compared with only its best candidate. This
resolves a near-duplicate cluster of any size without enumerating its pairs. The few unresolved lines are then
compared with all their candidates inside the task that generates them, so those pairs are not materialized either.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.rows import join_on_row_key, pack_with_row_key, unpack_rows
from rollbook.llm.set_join import TILE_SIZE, SetSimilarityJoin
from rollbook.llm.text import (
    WORD_PATTERN,
    split_lines,
    lower_ascii,
    null_to_empty,
    split_words,
)
from rollbook.llm.word_sets import COUNTER_BITS, count_words, distinct_word_sets
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import union_all
from rollbook.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
    write_with_metrics,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Switch to the exhaustive search once the unresolved lines fit in this many tiles.
_SMALL_TILE_COUNT = 16

# Maximum number of 8-byte keys to broadcast when prefiltering texts with candidates. Above this, all texts are shuffled.
_MAX_BROADCAST_KEYS = 8_000_000


def deduplicate_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    counter_bits: int = COUNTER_BITS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Remove near-duplicate lines from each document's ``text``.

    Adds ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line numbers), replacing any
    existing columns with those names.

    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least ``threshold``. Lines
    are split on line feeds, compared as sets of ASCII-lowercased words, and ordered by ``doc_id`` and then by line
    number. ``counter_bits`` and ``tile_size`` only affect performance.

    Lines without words are always kept, so null and empty texts are unchanged. Lines and texts are never truncated.
    Among duplicate rows only one keeps its lines, and null ids sort last. Empty input returns an empty DataFrame.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("the threshold must be between 0.01 and 1")
    spark = documents.sparkSession
    similarity_join = SetSimilarityJoin(
        Fraction(threshold).limit_denominator(10_000), tile_size
    )
    rows = pack_with_row_key(documents)
    path = scratch_path(spark, "kept-lines")
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        lines_to_keep = _find_lines_to_keep(
            rows.select("row_key", null_to_empty("original.text").alias("text")),
            similarity_join,
            counter_bits,
        )
        write_with_metrics(lines_to_keep, path)
    return _rebuild_text(join_on_row_key(rows, spark.read.parquet(path)))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle cleanup. Each step is materialized, so its shuffle files are not needed again."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_lines_to_keep(
    texts: DataFrame, similarity_join: SetSimilarityJoin, counter_bits: int
) -> DataFrame:
    """Return a ``kept`` array per document: the numbers of the lines that contain words and match no earlier line."""
    lines = texts.select(
        "row_key", F.posexplode(split_lines("text")).alias("line_no", "text")
    )
    sets, metrics = _materialize_word_sets(
        distinct_word_sets(
            lines, count_words(texts, counter_bits), similarity_join.threshold
        )
    )
    duplicates = _find_duplicate_lines(
        sets, metrics["postings"], texts, similarity_join
    )
    tagged_lines = sets.selectExpr("row_key", "line_no AS first_line").unionByName(
        duplicates.selectExpr("later.row_key", "later.line_no AS matched_line"),
        allowMissingColumns=True,
    )
    lines_to_keep = F.expr(
        "array_except(collect_list(first_line), collect_list(matched_line)) AS kept"
    )
    return tagged_lines.groupBy("row_key").agg(lines_to_keep)


def _materialize_word_sets(sets: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_with_metrics(
        sets,
        "word-sets",
        sets=F.count("*"),
        postings=F.expr("coalesce(sum(size(prefix)), 0)"),
    )


def _find_duplicate_lines(
    sets: DataFrame, postings: int, texts: DataFrame, similarity_join: SetSimilarityJoin
) -> DataFrame:
    """Return the key of each line whose word set matches an earlier one, in the ``later`` column."""
    line_key_columns = ["row_key", "line_no"]
    best_candidates = materialize(
        similarity_join.best_candidates(sets, postings), "candidates"
    )
    match_dfs = [_verified(best_candidates, texts, similarity_join.threshold)]
    unresolved_lines = (
        best_candidates.filter("has_more")
        .join(match_dfs[0], "later", "left_anti")
        .select("later.*")
    )
    unresolved_sets, unresolved_metrics = _materialize_word_sets(
        sets.join(
            materialize(unresolved_lines, "open-lines"), line_key_columns, "left_semi"
        )
    )

    # A very large cluster leaves unresolved lines in each tile. Repeat the cheap best-candidate pass among them.
    while (
        unresolved_metrics["sets"] > _SMALL_TILE_COUNT * similarity_join.tile_size
        and match_dfs[-1].count() > unresolved_metrics["sets"]
    ):
        best_candidates = materialize(
            similarity_join.best_candidates(
                unresolved_sets, unresolved_metrics["postings"]
            ),
            "candidates",
        )
        match_dfs.append(_verified(best_candidates, texts, similarity_join.threshold))
        unresolved_sets, unresolved_metrics = _materialize_word_sets(
            unresolved_sets.join(
                match_dfs[-1].select("later.*"), line_key_columns, "left_anti"
            )
        )

    if unresolved_metrics["sets"]:
        total_words = F.expr("coalesce(sum(size), 0)")
        candidates, candidate_metrics = materialize_with_metrics(
            similarity_join.suspects(unresolved_sets, sets),
            "suspects",
            words=total_words,
        )
        candidates_with_words = join_lookups(
            candidates.withColumn("line", F.struct(*line_key_columns)),
            Lookup(_get_line_words(candidates, texts), "line"),
        )
        match_dfs.append(
            similarity_join.matches_among(
                candidates_with_words.drop("line"), candidate_metrics["words"]
            )
        )
    return union_all(match_dfs)


def _verified(
    candidates: DataFrame, texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the distinct ``later`` lines of the candidate pairs whose exact Jaccard similarity meets ``threshold``."""
    pairs = candidates.filter("earlier IS NOT NULL").select("later", "earlier")
    line_words = _get_line_words(
        pairs.selectExpr("inline(array(later, earlier))"), texts
    )
    pairs_with_words = join_lookups(
        pairs,
        *(
            Lookup(line_words.toDF(side, f"{side}_words"), side)
            for side in ("later", "earlier")
        ),
    )
    later_words = F.split("later_words", " ")
    earlier_words = F.split("earlier_words", " ")
    numerator, denominator = threshold.as_integer_ratio()
    overlap = F.size(F.array_intersect(later_words, earlier_words)).cast("long")
    total_size = F.size(later_words).cast("long") + F.size(earlier_words)
    return materialize(
        pairs_with_words.filter(
            overlap * (numerator + denominator) >= total_size * numerator
        )
        .select("later")
        .distinct(),
        "matched-lines",
    )


def _get_line_words(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct ``line`` in ``line_keys`` with its distinct ``words`` as a space-separated string."""
    lines_by_document = line_keys.groupBy("row_key").agg(
        F.expr("collect_set(line_no) AS wanted")
    )
    requested_lines, metrics = materialize_with_metrics(
        lines_by_document, "wanted-lines", texts=F.count("*")
    )
    if metrics["texts"] <= _MAX_BROADCAST_KEYS:
        texts = texts.join(
            F.broadcast(requested_lines.select("row_key")), "row_key", "left_semi"
        )
    # Exploding a one-element array stops the optimizer from re-splitting the text for every requested line.
    split_texts = join_on_row_key(texts, requested_lines, "inner").withColumn(
        "lines", F.explode(F.array(split_lines("text")))
    )
    line_words = split_texts.withColumn("line_no", F.explode("wanted")).select(
        F.struct("row_key", "line_no").alias("line"),
        F.array_join(
            F.array_distinct(split_words(lower_ascii(F.expr("lines[line_no]")))), " "
        ).alias("words"),
    )
    return materialize(line_words, "candidate-words")


def _rebuild_text(rows: DataFrame) -> DataFrame:
    """Rebuild each text from its ``kept`` lines and any lines without words."""
    lines = F.col("lines")
    line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
    line_numbers_with_words = F.filter(
        line_numbers, lambda line_no: lines[line_no].rlike(WORD_PATTERN)
    )
    remaining_lines = F.transform(
        F.array_except(line_numbers, "removed_lines"), lambda line_no: lines[line_no]
    )
    rebuilt_rows = (
        rows.withColumn("lines", split_lines("original.text"))
        .withColumn(
            "removed_lines",
            F.array_except(line_numbers_with_words, F.coalesce("kept", F.array())),
        )
        .withColumn(
            "text",
            F.when(F.isnotnull("original.text"), F.array_join(remaining_lines, "\n")),
        )
        .withColumn(
            "n_lines", F.when(F.isnotnull("original.text"), F.size(lines)).otherwise(0)
        )
    )
    return unpack_rows(rebuilt_rows, "text", "n_lines", "removed_lines")
