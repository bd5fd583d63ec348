import random
from collections import Counter
from dataclasses import replace
from functools import reduce

import pytest

from rollbook.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    sample_mixture,
)
from rollbook.llm.queries import DOMAINS, source_mixture
from tests.llm.corpus import (
    Document,
    documents,
    make_edge_case_documents,
    read_sample_documents,
    spark_hash,
    words,
)
from tests.support import collect_multiset

LEVELS = (
    MixtureLevel(
        "source",
        {"books": 1},
        otherwise=1,
        groups={"books": ["novels", "poems", "banned"]},
    ),
    MixtureLevel("lang", {"en": 3, "de": 1}),
    MixtureLevel("source", {"banned": 0}),
)
SIZES = {
    ("books", "en", "novels"): 400,
    ("books", "en", "poems"): 20,
    ("books", "en", "banned"): 500,
    ("books", "de", "novels"): 300,
    (None, "en", "web"): 9000,
    (None, None, None): 2000,
}


def corpus() -> list[Document]:
    rng, rows = random.Random(3), []
    for (_, lang, source), remaining_tokens in SIZES.items():
        while remaining_tokens:
            length = min(remaining_tokens, rng.randint(0, 19))
            rows.append(Document(len(rows), "word " * length, lang, source))
            remaining_tokens -= length
    return rows


def collect_leaf_budgets(spark, config: MixtureConfig) -> dict[tuple, int]:
    return {
        tuple(row.leaf): row.budget
        for row in compute_leaf_budgets(documents(spark, corpus()), config).collect()
    }


def take_token_budget(rows: list[Document], budget: int, seed: int) -> list[tuple]:
    def hash_values(*values: int) -> int:
        return (
            reduce(
                lambda acc, value: spark_hash(value.to_bytes(8, "little"), acc),
                values,
                42,
            )
            % 2**64
        )

    sampled, epoch = [], 0
    while budget > 0:
        is_full_epoch = budget >= sum(len(words(row.text)) for row in rows)
        for row in sorted(rows, key=lambda row: hash_values(seed, epoch, row.doc_id)):
            if is_full_epoch or budget > 0:
                sampled.append((row.doc_id, epoch))
                budget -= len(words(row.text))
        epoch += 1
    return sampled


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        pytest.param(80, [15, 15, 0, 10, 30, 10], id="by weight"),
        pytest.param(800, [280, 20, 0, 100, 300, 100], id="a sibling makes up"),
        pytest.param(1200, [400, 20, 0, 180, 450, 150], id="then the other language"),
        pytest.param(2720, [400, 20, 0, 300, 1500, 500], id="then the other domain"),
        pytest.param(99_999, [400, 20, 0, 300, 9000, 2000], id="beyond all capacity"),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(spark, tokens, expected):
    assert collect_leaf_budgets(spark, MixtureConfig(LEVELS, tokens)) == dict(
        zip(SIZES, expected)
    )


def test_each_leaf_samples_epochs_in_seeded_order_until_budget_is_met(spark, shuffling):
    config = MixtureConfig(LEVELS, 2777, max_epochs=3, seed=5)
    budgets = collect_leaf_budgets(spark, config)
    assert sum(budgets.values()) == 2777
    expected = Counter(
        sampled_row
        for (_, lang, source), budget in budgets.items()
        for sampled_row in take_token_budget(
            [row for row in corpus() if row[2:] == (lang, source)], budget, config.seed
        )
    )
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert (
        collect_multiset(
            sample_mixture(documents(shuffling, corpus(), "epoch"), config),
            "doc_id",
            "epoch",
        )
        == expected
    )


def test_handles_edge_case_documents_and_empty_input(spark):
    config = MixtureConfig(
        [MixtureLevel("lang"), MixtureLevel("source")], share=2, max_epochs=2
    )
    mixture_df = sample_mixture(
        documents(spark, make_edge_case_documents()), config, number_epochs=False
    )
    assert mixture_df.columns == documents(spark, []).columns
    assert collect_multiset(mixture_df, *Document._fields) == Counter(
        make_edge_case_documents() * 2
    )
    assert sample_mixture(documents(spark, []), config).isEmpty()


def test_reads_token_counts_from_configured_column(spark):
    docs_df = documents(spark, corpus()).selectExpr(
        "*", "if(doc_id = 0, NULL, 2) AS counted"
    )
    budgets_df = compute_leaf_budgets(
        docs_df, replace(MixtureConfig(LEVELS), token_column="counted")
    )
    assert sum(row.tokens for row in budgets_df.collect()) == 2 * len(corpus()) - 2


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("lang", {"en": -1})


def test_query_respects_domain_weights(spark, sample):
    total_tokens = sum(len(words(row.text)) for row in read_sample_documents(sample))
    tokens_by_domain = Counter()
    for row in source_mixture(spark, str(sample)).collect():
        tokens_by_domain[
            next((domain for domain in DOMAINS if row.source in DOMAINS[domain]), "web")
        ] += len(words(row.text))
    for domain, weight in {"books": 0.25, "news": 0.2, "web": 0.55}.items():
        assert (
            weight * total_tokens - 1
            <= tokens_by_domain[domain]
            <= 1.2 * weight * total_tokens
        )
