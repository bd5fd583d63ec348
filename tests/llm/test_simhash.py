import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rollbook.llm.hamming import find_hamming_edges, plan_segments, spanning_forest
from rollbook.llm.queries import simhash_components
from rollbook.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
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
from tests.support import collect_multiset, make_df


def compute_expected_fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def assign_canonical_documents(
    rows: list[Document],
) -> list[tuple[Document, int, Document]]:
    """Return each row with its fingerprint and its group's canonical row (the first in corpus order)."""
    ordered = [
        (row, compute_expected_fingerprint(row.text))
        for row in sort_in_corpus_order(rows)
    ]
    components = cluster_by_hamming_distance(
        {fingerprint for _, fingerprint in ordered}, 4
    )
    canonical_rows = {}
    return [
        (row, fingerprint, canonical_rows.setdefault(components[fingerprint], row))
        for row, fingerprint in ordered
    ]


def near_copies() -> list[Document]:
    """Build a chain of single-word edits whose last version is far from its first, plus edge cases."""
    rng = random.Random(4)
    tokens = generate_text("drift", 400).split()
    rows = []
    for doc_id in rng.sample(range(100, 180), 80):
        tokens[rng.randrange(400)] = generate_text(doc_id, 1)
        rows.append(Document(doc_id, " ".join(tokens)))
    return [
        *rows,
        Document(1, "A b"),
        Document(2, "a\tB "),
        Document(3, "É b"),
        Document(4, "é b"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("count", [2, 3, 4])
@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_segments_are_disjoint_and_radii_cover_max_distance(count, distance):
    segments = plan_segments(count, distance)
    assert sum(segment.radius + 1 for segment in segments) == distance + 1
    bits = [
        bit
        for segment in segments
        for bit in range(segment.shift, segment.shift + segment.width)
    ]
    assert len(set(bits)) == len(bits) and max(bits) == 63


def test_spanning_forest_preserves_connected_components():
    edges = np.random.default_rng(5).integers(-200, 200, (2, 260))
    components = find_connected_components(range(-200, 200), edges.T.tolist())
    expected = {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }
    assert dict(spanning_forest(edges).T.tolist()) == expected


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (6, 4)])
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, segments):
    rng = random.Random(distance)

    def flip_random_bits(centre: int, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips))
        )

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, distance + 1) for centre in centres),
        *(flip_random_bits(centres[2], 5) for _ in range(400)),
    }
    fingerprints_df = make_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_hamming_edges(
            fingerprints_df, distance, segments, 8
        ).collect()
    ]
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)
    assert len(edges) < 4 * len(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark):
    assignments = assign_canonical_documents(near_copies())
    assert any(
        (fingerprint ^ compute_expected_fingerprint(canonical.text)).bit_count() > 4
        for _, fingerprint, canonical in assignments
    )
    results = find_near_duplicate_groups(
        documents(spark, near_copies(), "fingerprint", "root")
    ).collect()
    expected = Counter(
        (row.doc_id, fingerprint, canonical.doc_id)
        for row, fingerprint, canonical in assignments
    )
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
        )
        == expected
    )


def test_keeps_one_canonical_row_per_group(shuffling):
    docs_df = documents(shuffling, near_copies())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, *Document._fields) == Counter(
        {canonical for *_, canonical in assign_canonical_documents(near_copies())}
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_returns_hex_fingerprints_and_min_doc_id_per_component(spark, sample):
    assignments = assign_canonical_documents(read_sample_documents(sample))
    expected = Counter(
        (row.doc_id, f"{fingerprint:016x}", canonical.doc_id)
        for row, fingerprint, canonical in assignments
    )
    assert collect_multiset(simhash_components(spark, str(sample))) == expected
