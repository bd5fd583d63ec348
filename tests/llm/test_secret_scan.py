"""Tests for secret scanning. All keys, passwords and tokens in this module are fake."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from string import ascii_letters, ascii_uppercase, digits

import pytest

from rollbook.llm.queries import secret_spans
from rollbook.llm.secret_scan import CHARACTER_CLASSES, find_secrets
from tests.llm.corpus import (
    Document,
    documents,
    make_edge_case_documents,
    read_sample_documents,
)
from tests.support import collect_multiset

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_SECRET_RULES = (
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
)
ALPHABETS = (ascii_letters + digits + "+/", ascii_uppercase + digits, digits + "abcdef")


def find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in BASE_SECRET_RULES
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def find_all_spans(text: str | None) -> tuple:
    def has_high_entropy_window(candidate: str) -> bool:
        windows = (
            (candidate[start : start + char_class.window], char_class)
            for char_class in CHARACTER_CLASSES
            for start in range(len(candidate) - char_class.window + 1)
        )
        return any(
            set(window) <= set(char_class.alphabet)
            and entropy(window) >= char_class.min_bits
            for window, char_class in windows
        )

    matches = re.finditer("[A-Za-z0-9+/_-]{20,}", text or "")
    entropy_spans = [
        ("entropy", *match.span())
        for match in matches
        if has_high_entropy_window(match[0])
    ]
    return tuple(
        sorted(find_base_spans(text) + entropy_spans, key=lambda span: span[1])
    )


def generate_fuzz_text(rng: random.Random) -> str:
    def generate_random_string() -> str:
        alphabet = rng.choice(ALPHABETS)
        return "".join(
            rng.choices(alphabet[: rng.randint(4, len(alphabet))], k=rng.randint(5, 45))
        )

    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey'",
        "ſecret",
        " = ",
        ":",
        '="',
        "AKIA",
        " ",
        "\n",
        "😀é",
        "a" * 30,
    ]
    return "".join(
        generate_random_string() if rng.random() < 0.35 else rng.choice(fragments)
        for _ in range(25)
    )


def collect_spans_by_id(df) -> Counter:
    return Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in df.collect())


def test_spans_match_brute_force(spark):
    rng = random.Random(1)
    rows = [
        *(Document(doc_id, generate_fuzz_text(rng)) for doc_id in range(300)),
        Document(300, "token=token: madeup-value token=1234567 token=12345678"),
        Document(301, "secret=madeup-value " * 3000),
        *make_edge_case_documents(),
    ]
    expected = Counter((row.doc_id, find_all_spans(row.text)) for row in rows)
    assert len({span[0] for _, spans in expected for span in spans}) == 4
    assert (
        collect_spans_by_id(
            find_secrets(documents(spark, rows, "spans", "kind"), allow_list=())
        )
        == expected
    )


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_detects_random_keys_with_high_recall(spark, alphabet):
    rng = random.Random(2)
    rows = [
        Document(doc_id, f"use {''.join(rng.choices(alphabet, k=30))} here")
        for doc_id in range(200)
    ]
    flagged_df = find_secrets(documents(spark, rows)).filter(
        "array_contains(spans.kind, 'entropy')"
    )
    assert flagged_df.count() >= 194


@pytest.mark.parametrize("length", [20, 21, 22, 23])
def test_detects_short_mixed_case_keys(spark, length):
    rng = random.Random(3)
    rows = [
        Document(doc_id, f"use {''.join(rng.choices(ALPHABETS[0], k=length))}== here")
        for doc_id in range(200)
    ]
    results = collect_spans_by_id(find_secrets(documents(spark, rows)))
    assert sum(("entropy", 4, 4 + length) in spans for _, spans in results) >= 180


def test_allow_list_suppresses_false_positives_but_not_base_rule_matches(spark):
    non_secrets = [
        "123e4567-e89b-12d3-a456-9f6614c74ab0",
        "org/questions/48213/why-does-my-quick-fox-jump",
        "AbstractSingletonProxyFactoryBeanWithQueue",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "q7Zk2LxW9vRb4TnY8mEXAMPLEc3Hd6Fj",
    ]
    assert sum(bool(find_all_spans(text)) for text in non_secrets) >= 4
    rows = [Document(0, " ".join(non_secrets)), Document(1, f"token={non_secrets[-1]}")]
    assert collect_spans_by_id(find_secrets(documents(spark, rows))) == {
        (0, ()): 1,
        (1, (("assign", 0, 38),)): 1,
    }


def test_assignment_span_covers_full_match_when_value_meets_min_length(spark):
    rows = [
        Document(0, f'😀 API_key = "{"a" * 32}"'),
        Document(1, "password = 1234567"),
    ]
    assert collect_spans_by_id(find_secrets(documents(spark, rows))) == {
        (0, (("assign", 2, 45), ("hex", 13, 45))): 1,
        (1, ()): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_query_returns_base_span_counts_and_digest(spark, sample):
    def summarize_spans(text: str) -> tuple:
        spans = find_base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            *(sum(span[0] == kind for span in spans) for kind, *_ in BASE_SECRET_RULES),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = Counter(
        (row.doc_id, *summarize_spans(row.text))
        for row in read_sample_documents(sample)
    )
    assert (
        collect_multiset(
            secret_spans(spark, str(sample)),
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
        )
        == expected
    )
