import json
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rollbook.errors import RollbookError
from rollbook.llm import encoding, token_files
from rollbook.llm.encoding import Encoder
from rollbook.llm.queries import TOKENIZER, token_file_digests
from rollbook.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import (
    Document,
    documents,
    sort_in_corpus_order,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import collect_multiset

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028\u3000éà日😀1!'",
    " ",
    "  ",
    "a",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def compute_expected_encoding(
    docs: list[Document], tokenizer_file, end_id: int = 0
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    sorted_docs = sort_in_corpus_order(docs)
    token_ids = [
        [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, end_id]
        for doc in sorted_docs
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (doc.doc_id, offset, len(ids), ids)
        for doc, offset, ids in zip(sorted_docs, offsets, token_ids)
    ]


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / TOKENIZER).read_text(encoding="utf-8")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_MOST_PIECES", 200)
        yield Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=6,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(["passed over", *texts])[1:])
    assert encoded.to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_memory_is_bounded_for_long_pieces(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(encoding, "_MOST_BYTES", 50_000, raising=False)
    tokenizer_json = (tokenizer_dir / TOKENIZER).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    baseline_bytes = pa.total_allocated_bytes()
    for text in ("日本語" * length for length in range(300, 400)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]
    assert pa.total_allocated_bytes() - baseline_bytes < 100_000


@pytest.mark.parametrize(
    ("name", "end_id", "token_type"),
    [(TOKENIZER, 0, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_token_files_contain_all_documents_in_order(
    shuffling, tmp_path, tokenizer_dir, name, end_id, token_type
):
    docs = [
        *(Document(i * 7 % 50, generate_text(i, i)) for i in range(50)),
        *make_edge_case_documents(),
    ]
    output_dir = tmp_path / "token files"
    expected = compute_expected_encoding(docs, tokenizer_dir / name, end_id)
    manifest = write_token_files(
        documents(shuffling, docs), str(output_dir), str(tokenizer_dir / name), end_id
    )
    assert (
        sorted(
            map(tuple, read_token_files(shuffling, str(output_dir)).collect()),
            key=lambda row: row[1],
        )
        == expected
    )

    assert manifest == json.loads((output_dir / "manifest.json").read_text())
    assert manifest["token_type"] == token_type and len(manifest["shards"]) > 1
    memmaps = [
        np.memmap(output_dir / f"{shard['name']}.tokens", token_type, "r")
        for shard in manifest["shards"]
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for *_, ids in expected for token in ids
    ]
    assert (
        TokenShard(str(output_dir), manifest["shards"][0]["name"], token_type)[
            3
        ].tolist()
        == expected[3][3]
    )


@pytest.mark.parametrize("can_map", [True, False])
def test_shard_loads_only_requested_tokens(tmp_path, monkeypatch, can_map):
    count = 1 << 20
    np.arange(count, dtype="<u4").tofile(tmp_path / "large.tokens")
    np.array([0, count - 3, count], "<u8").tofile(tmp_path / "large.offsets")
    np.array([1, 2], "<i8").tofile(tmp_path / "large.ids")
    monkeypatch.setattr(
        token_files, "locate", lambda uri: (LocalFileSystem(use_mmap=can_map), uri)
    )

    baseline_bytes = pa.total_allocated_bytes()
    shard = TokenShard(str(tmp_path), "large", "<u4")
    assert (
        shard[1].tolist()
        == shard.tokens_between(count - 3, count + 9).tolist()
        == [count - 3, count - 2, count - 1]
    )
    assert pa.total_allocated_bytes() - baseline_bytes < 4096
    assert np.shares_memory(shard[1], shard[1]) == can_map


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, tokenizer_dir
):
    args = (documents(spark, []), str(tmp_path), str(tokenizer_dir / TOKENIZER))
    assert write_token_files(*args)["shards"] == []
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(RollbookError):
        write_token_files(*args)


def test_detects_truncated_shard(spark, tmp_path, tokenizer_dir):
    write_token_files(
        documents(spark, [Document(None, "")]),
        str(tmp_path),
        str(tokenizer_dir / TOKENIZER),
    )
    assert read_token_files(spark, str(tmp_path)).collect() == [(None, 0, 1, [0])]
    next(tmp_path.glob("*.tokens")).write_bytes(b"")
    with pytest.raises(PythonException, match="sizes in the manifest"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_digests_match_expected_checksums(spark, sample, tokenizer_dir):
    encoded = compute_expected_encoding(
        read_sample_documents(sample), tokenizer_dir / TOKENIZER
    )
    expected = Counter(
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in encoded
    )
    assert collect_multiset(token_file_digests(spark, str(sample))) == expected
