from collections import Counter

import pytest

from rollbook.llm.definitions import QUALITY_VERDICTS_SQL
from rollbook.llm.quality import SIGNALS, drop_low_quality, fit_prior, evaluate_quality
from rollbook.llm.queries import quality_verdicts
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    Document,
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
    run_duckdb_query,
    words,
    write_table,
)
from tests.support import assert_same_rows, collect_multiset, make_df


def make_host_documents(
    host: str, first_id: int, num_clean: int, num_low_quality: int
) -> list[Document]:
    texts = [
        generate_text((host, index), 60) for index in range(num_clean + num_low_quality)
    ]
    texts[num_clean:] = [text.replace(" ", "### ") for text in texts[num_clean:]]
    return [
        Document(first_id + index, text, source=host)
        for index, text in enumerate(texts)
    ]


HOST_DOCUMENTS = [
    *make_host_documents("good", 2000, 40, 2),
    *make_host_documents("fair", 2100, 30, 5),
    *make_host_documents("spam", 2200, 3, 27),
    *make_host_documents("unlucky", 2300, 0, 1),
    *make_host_documents(None, 2400, 1, 30),
]
EDGE_CASE_DOCUMENTS = [
    Document(3000, "a b c a b c"),
    Document(3001, "a a a a"),
    Document(3002, "a b a b"),
    Document(3003, "x y\nx y\n\n\n \nx y\r\nx y"),
    Document(3004, generate_text("exactly", 50)),
    Document(3005, generate_text("one short", 49)),
    Document(
        3006,
        f"{generate_text('half', 15)} {generate_text('rest', 30)} {generate_text('half', 15)}",
    ),
    Document(
        3007,
        f"{generate_text('half', 15)} {generate_text('rest', 29)} {generate_text('half', 15)}",
    ),
    *make_host_documents("web", 3100, 40, 0),
]


def compute_expected_signals(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return evaluate_quality(
        documents(
            spark,
            [*HOST_DOCUMENTS, *EDGE_CASE_DOCUMENTS, *make_edge_case_documents()],
            "n_words",
        )
    )


def test_signals_match_reference_implementation(verdicts):
    expected = Counter(
        (row.doc_id, *compute_expected_signals(row.text))
        for row in (*HOST_DOCUMENTS, *EDGE_CASE_DOCUMENTS, *make_edge_case_documents())
    )
    assert collect_multiset(verdicts, "doc_id", *SIGNALS) == expected


def test_values_at_threshold_pass(verdicts):
    kept_by_id = dict(
        collect_multiset(
            verdicts.filter("doc_id BETWEEN 3004 AND 3007"), "doc_id", "kept"
        ).keys()
    )
    assert kept_by_id == {3004: True, 3005: False, 3006: True, 3007: False}


def test_rejects_host_only_with_sufficient_evidence(verdicts):
    assert collect_multiset(verdicts.filter("host_rejected"), "host", "kept") == {
        ("spam", False): 30
    }
    assert collect_multiset(
        verdicts.filter("host = 'unlucky'"), "failed_rules", "kept"
    ) == {("symbols", True): 1}


def test_applies_only_base_rules_when_host_is_null(verdicts):
    assert set(
        collect_multiset(
            verdicts.filter("host IS NULL"), "host_failure_rate", "kept <> base_failed"
        )
    ) == {(None, True)}


def test_filter_matches_quality_verdicts(shuffling, verdicts):
    docs_df = documents(
        shuffling, [*HOST_DOCUMENTS, *EDGE_CASE_DOCUMENTS, *make_edge_case_documents()]
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "source") == collect_multiset(
        verdicts.filter("kept"), "doc_id", "host"
    )


def test_prior_strength_decreases_with_variance_between_hosts(spark):
    def fit_from_counts(*failure_counts: int):
        return fit_prior(
            make_df(
                spark,
                "documents bigint, failures bigint",
                [(1000, count) for count in failure_counts],
            )
        )

    assert fit_from_counts(195, 200, 205) == (0.2, 1000)
    assert fit_from_counts(100, 200, 300) == (0.2, pytest.approx(15.2, abs=0.1))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample, tmp_path):
    rows = [
        *read_sample_documents(sample),
        *HOST_DOCUMENTS,
        *EDGE_CASE_DOCUMENTS,
        *make_edge_case_documents()[:7],
    ]
    input_dir = write_table(tmp_path, "documents", DOCUMENT_SCHEMA, rows)
    assert_same_rows(
        quality_verdicts(spark, input_dir).toArrow(),
        run_duckdb_query(input_dir, "documents", QUALITY_VERDICTS_SQL),
    )
