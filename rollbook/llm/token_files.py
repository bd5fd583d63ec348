"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

Each shard consists of three headerless little-endian files:

* ``NAME.tokens``: the documents' concatenated token ids, as uint16 if all ids fit and uint32 otherwise;
* ``NAME.offsets``: each document's start offset followed by the final end offset, in tokens, as uint64;
* ``NAME.ids``: each document's ``doc_id``, as int64. Documents with a null id come last and have no entry.

``manifest.json`` lists the shards in order, each with its ``token_base``, the total token count of all preceding
shards. Shards can therefore be written independently, and each text is encoded only once. The manifest is written
last; a directory without one is incomplete.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.encoding import task_encoder
from rollbook.llm.rows import corpus_order, pack_rows
from rollbook.llm.tasks import (
    locate,
    new_folder,
    ship_library,
    split_by_cost,
    rebatch_by_bytes,
    whole_file,
)
from rollbook.sources.filesystem import Folder

MANIFEST_FILENAME = "manifest.json"

# Keep blocks small: encoding allocates intermediate arrays many times the size of the block.
_BLOCK_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


class TokenShard:
    """Memory-mapped reader for one shard. On remote storage, only the requested tokens are fetched."""

    def __init__(self, folder: str, name: str, token_type: str) -> None:
        self._tokens = _open_file(f"{folder}/{name}.tokens")
        self._token_type = np.dtype(token_type)
        self.token_count = self._tokens.size() // self._token_type.itemsize
        self.offsets = _memory_map_array(f"{folder}/{name}.offsets", "<u8")
        self.doc_ids = _memory_map_array(f"{folder}/{name}.ids", "<i8")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at zero-based index ``number`` without reading other documents."""
        return self.tokens_between(self.offsets[number], self.offsets[number + 1])

    def tokens_between(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, clamped to the end of the shard. The range may span documents."""
        start_byte, end_byte = (
            min(int(offset), self.token_count) * self._token_type.itemsize
            for offset in (start, stop)
        )
        return np.frombuffer(
            self._tokens.get_stream(start_byte, end_byte - start_byte).read_buffer(
                end_byte - start_byte
            ),
            self._token_type,
        )


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> dict:
    """Tokenize each text, append ``end_id``, write to a new directory by ascending ``doc_id``; return the manifest.

    ``path`` must be accessible to all executors; ``tokenizer_file`` is read only on the driver. Null and empty texts
    encode to just ``end_id``, and long texts are not truncated. Duplicate rows are preserved. Rows with the same id
    are ordered by a hash of their text, and null ids sort last. Other columns are ignored, and empty input produces
    a manifest with no shards.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be between 0 and 2 ** 31 - 1")
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    token_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    folder = new_folder(spark, path)
    ship_library(spark)

    packed = pack_rows(documents.select("doc_id", "text")).withColumn(
        "origin", F.spark_partition_id()
    )
    ordered = packed.orderBy(corpus_order()).selectExpr(
        "bigint(original.doc_id) AS doc_id", "coalesce(original.text, '') AS text"
    )
    write_partition = partial(_write_shard, folder, definition, token_type, end_id)
    # Safe to collect: each task returns at most one small summary row.
    shards = sorted(
        ordered.mapInArrow(
            write_partition, "name string, documents bigint, tokens bigint"
        ).collect()
    )
    token_bases = accumulate((shard.tokens for shard in shards), initial=0)
    shard_entries = [
        {**shard.asDict(), "token_base": base}
        for shard, base in zip(shards, token_bases)
    ]
    manifest = {"token_type": token_type, "end_id": end_id, "shards": shard_entries}
    with whole_file(folder, MANIFEST_FILENAME) as file:
        file.write(json.dumps(manifest, indent=1).encode())
    return manifest


def read_token_files(
    spark: SparkSession, path: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array, or a binary column of little-endian uint32 values if ``as_bytes`` is set.
    """
    folder = Folder(spark, path)
    manifest = json.loads(folder.read_text(MANIFEST_FILENAME))
    ship_library(spark)
    num_shards = len(manifest["shards"])
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    read_partition = partial(_read_shards, folder.uri(), manifest, as_bytes)
    return spark.range(num_shards, numPartitions=max(num_shards, 1)).mapInArrow(
        read_partition, schema
    )


def _write_shard(
    folder: str,
    definition: str,
    token_type: str,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = rebatch_by_bytes(batches, "text", _BLOCK_BYTES)
    if (first_block := next(blocks, None)) is None:
        return
    name = f"shard-{TaskContext.get().partitionId():07d}"
    num_documents = 0
    num_tokens = 0
    with (
        whole_file(folder, f"{name}.tokens") as token_file,
        whole_file(folder, f"{name}.offsets") as offset_file,
        whole_file(folder, f"{name}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for block in chain([first_block], blocks):
            encoded = task_encoder(definition).encode(block["text"])
            lengths = encoded.value_lengths().to_numpy()
            token_ids = np.insert(
                encoded.flatten().to_numpy().astype(token_type),
                np.cumsum(lengths),
                end_id,
            )
            token_file.write(token_ids)
            offset_file.write((num_tokens + np.cumsum(lengths + 1)).astype("<u8"))
            id_file.write(block["doc_id"].drop_null().to_numpy().astype("<i8"))
            num_documents, num_tokens = num_documents + len(block), num_tokens + len(
                token_ids
            )
            # Arrow's memory pool would otherwise retain freed memory for the worker's lifetime, even between tasks.
            pa.default_memory_pool().release_unused()
    yield pa.record_batch(
        {"name": [name], "documents": [num_documents], "tokens": [num_tokens]}
    )


def _read_shards(
    folder: str, manifest: dict, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard_idx in chain.from_iterable(batch["id"].to_pylist() for batch in batches):
        entry = manifest["shards"][shard_idx]
        shard = TokenShard(folder, entry["name"], manifest["token_type"])
        if (len(shard), shard.token_count) != (entry["documents"], entry["tokens"]):
            raise ValueError(
                f"the files of {entry['name']} in {folder} do not have the sizes in the manifest"
            )
        offsets = shard.offsets.astype(np.int64)
        for start, stop in split_by_cost(np.diff(offsets), _TOKENS_PER_BATCH):
            batch_offsets = offsets[start : stop + 1]
            doc_ids = pa.array(shard.doc_ids[start:stop])
            token_ids = shard.tokens_between(
                batch_offsets[0], batch_offsets[-1]
            ).astype("<i4")
            relative_offsets = (batch_offsets - batch_offsets[0]).astype(np.int32)
            if as_bytes:
                column = pa.Array.from_buffers(
                    pa.binary(),
                    stop - start,
                    [None, *map(pa.py_buffer, (4 * relative_offsets, token_ids))],
                )
            else:
                column = pa.ListArray.from_arrays(relative_offsets, token_ids)
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [doc_ids, pa.nulls(stop - start - len(doc_ids), pa.int64())]
                    ),
                    "start": entry["token_base"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "token_ids": column,
                }
            )


def _open_file(uri: str) -> pa.NativeFile:
    fs, path = locate(uri)
    return fs.open_input_file(path)


def _memory_map_array(uri: str, dtype: str) -> np.ndarray:
    with _open_file(uri) as file:
        return np.frombuffer(file.read_buffer(), dtype)
