"""Tests for benchmark decontamination. All benchmark questions in this module are synthetic."""

import re

import pytest

from rollbook.llm import decontamination
from rollbook.llm.decontamination import drop_contaminated, find_contamination
from rollbook.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    Document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support import collect_multiset, make_df

QUESTION_TEMPLATE = "{} has {} {} of rope. {} gives {} {} to {}. How much rope does {} have left after {} goes home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tomas", "12", "meters", "Tomas", "5", "meters", "Ines", "Tomas", "Ines"
)
PASSAGE = generate_text("passage", 60, 60)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "why do owls hoot loudly"),
    (4, "add 11, 25, 37, 41, 58, 63, 79, 84, 96"),
    (5, "of rope"),
    (6, None),
    (7, ""),
    (8, "猫が三匹いて犬が二匹いるなら動物は全部で何匹ですか"),
    (None, generate_text("unnamed", 20)),
    (
        9,
        "Ada May Lund sells two hundred pears, and Bo Lind buys forty-one of them. How many pears does Ada keep?",
    ),
    (10, "Who is Vera Lune?"),
    (11, generate_text("long item", 5_000)),
]

CONTAMINATED_CASES = {
    10: (ORIGINAL_QUESTION, [1]),
    11: (
        QUESTION_TEMPLATE.format(
            "Priya", "7.5", "yards", "Priya", "three", "yards", "Olek", "Priya", "Olek"
        ),
        [1],
    ),
    12: (ORIGINAL_QUESTION.upper(), [1]),
    13: (re.sub(r"\W+", "\n", ORIGINAL_QUESTION.lower()), [1]),
    14: (" ".join(PASSAGE.split()[20:33]), [2]),
    15: (
        " ".join(
            word for index, word in enumerate(PASSAGE.split()) if index % 11 != 10
        ),
        [2],
    ),
    16: (f"Why do owls hoot loudly? {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}", [1, 3]),
    17: (BENCHMARK_ITEMS[4][1], [4]),
    18: (f"問題:{BENCHMARK_ITEMS[8][1]}。", [8]),
    19: (BENCHMARK_ITEMS[9][1], []),
    21: (
        QUESTION_TEMPLATE.format(
            "Li Na",
            "sixty-two",
            "cm",
            "Li Na",
            "sixty one",
            "cm",
            "Jo Ann Moss",
            "Li",
            "Jo",
        ),
        [1],
    ),
    22: (
        "Tim sells 90 pears, and Sue buys 7 of them. How many pears does Tim keep?",
        [9],
    ),
    23: ("Ada May Lund sells two hundred pears, and Bo Lind buys forty-one", [9]),
    24: ("Who is Vera Lune?", [10]),
    25: (f"Exercise Sheet Part {ORIGINAL_QUESTION}", [1]),
    26: (f"Exercise: {ORIGINAL_QUESTION}", [1]),
}
HARD_NEGATIVES = {
    30: QUESTION_TEMPLATE.format(
        "Priya", "7", "yards", "Olek", "3", "grams", "Mara", "Juno", "Kofi"
    ),
    31: " ".join(PASSAGE.split()[20:32]),
    32: "add 1, 2, 3, 4, 5, 6, 7, 8, 9",
    33: "why do owls hoot, and what of rope",
    34: " ".join(reversed(PASSAGE.split())),
    35: "Who is Vera Stone? Who is Kofi?",
    36: QUESTION_TEMPLATE.format(
        "Li Na",
        "7",
        "yards",
        "Jo Moss",
        "3",
        "grams",
        "Mara Lund",
        "Juno Lind",
        "Kofi Rao",
    ),
}


def corpus() -> list[Document]:
    texts = {
        doc_id: text for doc_id, (text, _) in CONTAMINATED_CASES.items()
    } | HARD_NEGATIVES
    padded_docs = [
        Document(
            doc_id, f"{generate_text(doc_id, 30)} {text} {generate_text(-doc_id, 30)}"
        )
        for doc_id, text in texts.items()
    ]
    return [
        *padded_docs,
        Document(20, f"{generate_text('before', 20_000)} {ORIGINAL_QUESTION}"),
        *make_edge_case_documents(),
    ]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_colliding_columns(make_df(spark, "item_id bigint, text string", items))


@pytest.fixture(scope="module")
def found(spark):
    return find_contamination(
        documents(spark, corpus(), "contaminated", "best"), benchmark(spark)
    ).collect()


def test_flags_copies_and_template_variants_but_not_hard_negatives(found):
    assert len(found) == len(corpus())
    expected = {
        doc_id: item_ids for doc_id, (_, item_ids) in CONTAMINATED_CASES.items()
    } | {20: [1]}
    assert {row.doc_id: row.item_ids for row in found if row.contaminated} == expected


def test_reports_item_share_and_changed_slot_count(found):
    metrics_by_id = {row.doc_id: (row.item_share, row.changed_slots) for row in found}
    assert (metrics_by_id[10], metrics_by_id[11], metrics_by_id[30]) == (
        (1, 0),
        (1, 5),
        (0, 0),
    )


def get_contamination_results(spark, items: list[str], texts: list[str]) -> list[tuple]:
    docs_df = documents(
        spark, [Document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    results = sorted(
        find_contamination(docs_df, benchmark(spark, list(enumerate(items)))).collect()
    )
    return [(row.item_ids, row.item_share, row.changed_slots) for row in results]


def test_detects_exact_copies_regardless_of_adjacent_words(spark):
    question = "Tom has 12 apples and gives 5 of them to a friend. How many apples does Tom have left?"
    items = [question, "Who is Vera Lune?", "Ada May asks why Ada sings"]
    expected = {
        f"Question: {question}": ([0], 1, 0),
        question.replace("does Tom", "does Sue"): ([0], 16 / 19, 0),
        f"{items[1]} Answer: nobody": ([1], 1, 0),
        f"Exam Question: {items[2]}": ([2], 1, 0),
    }
    assert get_contamination_results(spark, items, list(expected)) == list(
        expected.values()
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    def format_numbers(start: int) -> str:
        return ", ".join(map(str, range(start, start + 30)))

    template = "{} drives {} miles in {} hours and {} drives {} miles in {} hours. Who is faster?"
    items = [
        template.format("Tom", 60, 2, "Ann", 90, 3),
        f"What is the mean of {format_numbers(100)}?",
    ]
    expected = {
        template.format("Tom", 40, 5, "Ann", 70, 4): ([0], 1, 4),
        template.format("Li Na", 40, 5, "Olek", 70, 4): ([0], 1, 6),
        template.format("Bo", 7, 7, "Bo", 7, 7): ([], 0, 0),
        f"What is the mean of {format_numbers(200)}?": ([1], 1, 30),
        f"a table of {format_numbers(200)}": ([], 0, 0),
        f"rows {format_numbers(100)}": ([1], 30 / 35, 0),
    }
    assert get_contamination_results(spark, items, list(expected)) == list(
        expected.values()
    )


def test_drops_same_documents_when_benchmark_exceeds_broadcast_limit(
    shuffling, found, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 0)
    docs_df = documents(
        shuffling,
        [
            *corpus(),
            Document(None, ORIGINAL_QUESTION),
            Document(9007, ORIGINAL_QUESTION),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(shuffling))
    assert clean_df.columns == docs_df.columns
    contaminated_ids = {row.doc_id for row in found if row.contaminated}
    assert sorted(
        collect_multiset(clean_df, "doc_id", "text").elements(), key=repr
    ) == sorted(
        (row[:2] for row in corpus() if row.doc_id not in contaminated_ids), key=repr
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, corpus()[:3]), benchmark(spark, [])).count()
        == 3
    )


def test_query_flags_documents_with_13_gram_overlap(spark, sample):
    def extract_ngrams(text: str) -> set[tuple]:
        tokens = re.findall(r"\w+", text.upper())
        return set(zip(*(tokens[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_sample_rows(sample, "benchmark", "text")
        )
    )
    expected = {
        (row.doc_id,)
        for row in read_sample_documents(sample)
        if extract_ngrams(row.text) & benchmark_ngrams
    }
    flagged_df = benchmark_contamination(spark, str(sample)).filter("contaminated")
    assert expected and set(collect_multiset(flagged_df, "doc_id")) == expected
