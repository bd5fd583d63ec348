import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from xxhash import xxh3_128_digest

from rollbook.llm import line_dedup
from rollbook.llm.line_dedup import deduplicate_lines
from rollbook.llm.queries import deduplicated_lines
from rollbook.llm.word_sets import count_words
from tests.llm.corpus import (
    Document,
    documents,
    sort_in_corpus_order,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    words,
)


def dedup_lines_brute_force(rows: list[Document], threshold: str = "0.8") -> Counter:
    (numerator, denominator), seen, results = (
        Fraction(threshold).as_integer_ratio(),
        set(),
        Counter(),
    )

    def meets_jaccard_threshold(left: frozenset, right: frozenset) -> bool:
        return (
            len(left & right) * (numerator + denominator)
            >= (len(left) + len(right)) * numerator
        )

    for row in sort_in_corpus_order(rows):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate((row.text or "").split("\n")):
            word_set = frozenset(words(lower_ascii(line)))
            if word_set and any(
                meets_jaccard_threshold(word_set, previous) for previous in seen
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen.add(word_set)
        results[
            row.doc_id, row.text and "\n".join(retained_lines), tuple(removed_indices)
        ] += 1
    return results


def collect_dedup_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in df.collect()
    )


def generate_near_duplicates(seed: int) -> list[Document]:
    """Generate documents from a small vocabulary, with varied line lengths and similarities on both sides of any threshold."""
    rng, vocabulary, lines = (
        random.Random(seed),
        generate_text("vocabulary", 900).split(),
        [],
    )
    for length in [*range(1, 13)] * 6 + [20, 40, 75, 80, 85, 150, 170, 330, 700]:
        pool = vocabulary[: max(25, length * 5 // 4)]
        line = rng.sample(pool, length)
        for _ in range(8):
            shared_words = rng.sample(line, length - rng.randint(0, length // 5))
            lines.append(
                " ".join(
                    shared_words
                    + rng.choices(
                        pool + shared_words, k=rng.randint(0, 1 + length // 5)
                    )
                )
            )
    lines = [
        rng.choice([line, line.upper(), f"\t{line}\r", ""])
        for line in rng.sample(lines, len(lines))
    ]
    return [Document(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_removed_lines_match_brute_force(spark, threshold):
    rows = [*generate_near_duplicates(1), *make_edge_case_documents()]
    result_df = deduplicate_lines(documents(spark, rows, "n_lines"), float(threshold))
    assert collect_dedup_results(result_df) == dedup_lines_brute_force(rows, threshold)
    assert result_df.columns == [
        *documents(spark, []).columns,
        "n_lines",
        "removed_lines",
    ]


def test_finds_all_matches_with_small_tiles_and_counter_collisions(shuffling):
    rows = generate_near_duplicates(2)
    result_df = deduplicate_lines(
        documents(shuffling, rows), counter_bits=12, tile_size=3
    )
    assert collect_dedup_results(result_df) == dedup_lines_brute_force(rows)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = line_dedup._verified
    monkeypatch.setattr(
        line_dedup,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    rows = [
        Document(doc_id, f"{generate_text('shared', 30, 30)} visitor-{doc_id}")
        for doc_id in range(3000)
    ]
    result_df = deduplicate_lines(documents(spark, rows), tile_size=2)
    assert collect_dedup_results(result_df) == dedup_lines_brute_force(rows)
    assert len(candidate_counts) > 2 and sum(candidate_counts) < 3 * len(rows)


def test_word_counts_are_aggregated_across_tasks(spark):
    rows = [*generate_near_duplicates(3), *make_edge_case_documents()]
    hashes = (
        xxh3_128_digest(word.encode())
        for row in rows
        for word in words(lower_ascii(row.text))
    )
    counts = Counter(
        int.from_bytes(digest[:8], "little") >> 64 - 15 for digest in hashes
    )
    expected = [
        math.ceil(3 * math.log2(counts[bucket] or 1)) for bucket in range(2**15)
    ]
    assert count_words(documents(spark, rows), 15).tolist() == expected


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        deduplicate_lines(documents(spark, []), 0)


def test_query_matches_brute_force(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    assert collect_dedup_results(
        deduplicated_lines(spark, str(input_dir))
    ) == dedup_lines_brute_force(read_sample_documents(input_dir))
