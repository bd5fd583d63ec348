from pathlib import Path

import pytest

from corpus_pipeline import STAGES, build_token_files, run
from rollbook.llm.token_files import read_token_files
from rollbook.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    Document,
    documents,
    make_edge_case_documents,
    generate_text,
    write_table,
)
from tests.support import collect_multiset

BENCHMARK_ITEM = generate_text("benchmark item", 25)
CLEAN_DOCUMENTS = [
    Document(doc_id, generate_text(doc_id, 300), "en", "src1") for doc_id in range(40)
]
INJECTED_DOCUMENTS = [
    Document(100, "far too short"),
    Document(101, "again and again " * 40),
    Document(102, CLEAN_DOCUMENTS[0].text.upper()),
    Document(103, f"{CLEAN_DOCUMENTS[1].text} postscript"),
    Document(104, f"{generate_text('leak', 80)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("corpus"),
        "benchmark",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_documents_from_previous_output(spark, folder):
    stage_dfs = [
        documents(
            spark,
            [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS, *make_edge_case_documents()],
            "epoch",
        )
    ]
    for name, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])

    ids = [collect_multiset(df, "doc_id") for df in stage_dfs]
    removed_ids = [
        {doc_id for (doc_id,) in before - after} for before, after in zip(ids, ids[1:])
    ]
    assert removed_ids[:3] == [
        {100, 101, -9, 9001, 9002, 9003, 9005, None},
        {102, 103, 9006, 2**62},
        {104},
    ]
    assert removed_ids[3] and ids[4] <= ids[3] and ids[5] == ids[4]
    token_ranges = sorted(collect_multiset(stage_dfs[-1], "start", "start + n_tokens"))
    assert [start for start, _ in token_ranges] == [
        0,
        *(end for _, end in token_ranges[:-1]),
    ]


def test_builds_token_files_in_given_output_dir(spark, folder, tmp_path):
    write_table(
        Path(folder),
        "documents",
        DOCUMENT_SCHEMA,
        [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS],
    )
    manifest = build_token_files(spark, folder, str(tmp_path))
    written_ids = collect_multiset(read_token_files(spark, str(tmp_path)), "doc_id")
    assert written_ids and set(written_ids) <= {
        (row.doc_id,) for row in CLEAN_DOCUMENTS
    }
    assert sum(shard["documents"] for shard in manifest["shards"]) == len(written_ids)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "benchmark", "item_id bigint, text string", [])
    result_df = run(spark, write_table(tmp_path, "documents", DOCUMENT_SCHEMA, []))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    ]
