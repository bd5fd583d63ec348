"""Build compact word-set sketches of lines for a set similarity join.

Words are ordered by ascending corpus frequency. Frequencies are counted in a fixed-size table of hashed counters, so
the table can be broadcast regardless of vocabulary size. The join is exact as long as all tasks use the same order;
a counter collision only overestimates a rare word's frequency slightly.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rollbook.llm.tasks import ship_library, rebatch_by_bytes
from rollbook.llm.text import null_to_empty

COUNTER_BITS = 22

# Each count is quantized to a one-byte frequency level: ceil(_LEVEL_STEPS * log2(count)).
_LEVEL_STEPS = 3
_MAX_LEVEL = 127
_PAGE_BITS = 12
_BLOCK_BYTES = 4 << 20

# A bitmap uses one 64-bit integer for up to this many words, then doubles in size up to _MAX_BITMAP_INTEGERS.
_WORDS_PER_INTEGER = 80
_MAX_BITMAP_INTEGERS = 64

SET_COLUMNS = ("row_key", "line_no", "size", "bitmap", "prefix")


def count_words(texts: DataFrame, counter_bits: int = COUNTER_BITS) -> np.ndarray:
    """Count the words of the ``text`` column in ``2 ** counter_bits`` counters and return their frequency levels."""
    if not _PAGE_BITS <= counter_bits <= 28:
        raise ValueError(f"counter_bits must be between {_PAGE_BITS} and 28")
    ship_library(texts.sparkSession)
    non_null_texts = texts.select(null_to_empty("text").alias("text"))
    partial_counts = non_null_texts.mapInArrow(
        partial(_count, counter_bits), "page int, used binary, counts binary"
    )
    pages = (
        partial_counts.groupBy("page")
        .applyInArrow(_merge_page_counts, "page int, levels binary")
        .toArrow()
    )
    levels = np.zeros((1 << counter_bits - _PAGE_BITS, 1 << _PAGE_BITS), np.uint8)
    for page in pages.to_pylist():
        levels[page["page"]] = np.frombuffer(page["levels"], np.uint8)
    return levels.ravel()


def distinct_word_sets(
    lines: DataFrame, levels: np.ndarray, threshold: Fraction
) -> DataFrame:
    """Deduplicate lines by word set, returning a sketch of the earliest line for each non-empty set.

    ``lines`` must have ``row_key``, ``line_no`` and ``text``. A sketch holds the set's ``size``, a ``bitmap`` in which
    each word toggles one bit, and a ``prefix`` with the tokens of its rarest words. The prefix is long enough that two
    sets with a similarity of at least ``threshold`` must share a token. A token is a word's frequency level followed
    by 32 bits of its hash. Sets are considered equal if the sums of their words' 128-bit hashes match.
    """
    sketch = partial(
        _sketch_lines, lines.sparkSession.sparkContext.broadcast(levels), threshold
    )
    schema = "row_key bigint, line_no int, size int, bitmap binary, prefix array<bigint>, high bigint, low bigint"
    earliest = F.min(F.struct(*SET_COLUMNS)).alias("earliest")
    return (
        lines.mapInArrow(sketch, schema)
        .groupBy("high", "low")
        .agg(earliest)
        .select("earliest.*")
    )


def may_exceed_count(token: Column, max_count: int) -> Column:
    """Return a predicate that is false only if the token's word occurs at most ``max_count`` times in the corpus."""
    return F.shiftright(token, 32) > int(_LEVEL_STEPS * np.log2(max_count))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize ``texts``; return each word's text index and vocabulary index, and two hash halves per distinct word."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.large_binary())
    is_word = word_indices != vocabulary.index(b"").as_py()
    hashes = np.frombuffer(
        b"".join(map(xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))), "<u8"
    )
    return (
        word_lists.value_parent_indices().to_numpy()[is_word],
        word_indices[is_word],
        hashes.reshape(-1, 2),
    )


def _count(
    counter_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero counters by page, with their indices (``used``) and ``counts`` as packed integers."""
    counts = np.zeros(1 << counter_bits, np.int64)
    for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        _, word_indices, hashes = _words(batch["text"])
        np.add.at(
            counts,
            hashes[:, 0] >> 64 - counter_bits,
            np.bincount(word_indices, minlength=len(hashes)),
        )
    pages = {
        page_index: page
        for page_index, page in enumerate(counts.reshape(-1, 1 << _PAGE_BITS))
        if page.any()
    }
    yield pa.record_batch(
        {
            "page": pa.array(list(pages), pa.int32()),
            "used": pa.array(
                [
                    np.flatnonzero(page).astype("<u2").tobytes()
                    for page in pages.values()
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [page[page > 0].astype("<i8").tobytes() for page in pages.values()],
                pa.binary(),
            ),
        }
    )


def _merge_page_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum one page's partial counts batch by batch and quantize the totals to frequency levels."""
    totals = np.zeros(1 << _PAGE_BITS, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            totals[np.frombuffer(row["used"], "<u2")] += np.frombuffer(
                row["counts"], "<i8"
            )
    levels = np.minimum(
        np.ceil(_LEVEL_STEPS * np.log2(np.maximum(totals, 1))), _MAX_LEVEL
    )
    yield pa.record_batch(
        {"page": batch["page"][:1], "levels": [levels.astype(np.uint8).tobytes()]}
    )


def _sketch_lines(
    levels: Broadcast, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter_bits = len(levels.value).bit_length() - 1
    for batch in rebatch_by_bytes(batches, "text", _BLOCK_BYTES):
        line_indices, word_indices, hashes = _words(batch["text"])
        if not len(line_indices):
            continue
        sort_keys = (
            levels.value[hashes[:, 0] >> 64 - counter_bits].astype(np.uint64) << 56
            | hashes[:, 0] >> 8
        )
        order = np.argsort(sort_keys)
        ranks = np.empty(len(sort_keys), np.int64)
        sort_keys, hashes, ranks[order] = (
            sort_keys[order],
            hashes[order],
            np.arange(len(order)),
        )

        # A single sort orders each line's words by ascending frequency and makes duplicates adjacent.
        entries = np.sort(line_indices.astype(np.int64) << 32 | ranks[word_indices])
        entries = entries[np.diff(entries, prepend=-1) > 0]
        line_indices = entries >> 32
        word_ranks = entries & 0xFFFFFFFF
        starts = np.flatnonzero(np.diff(line_indices, prepend=-1))
        sizes = np.diff(starts, append=len(entries))

        high = hashes[:, 0][word_ranks]
        low = hashes[:, 1][word_ranks]
        prefix_lengths = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )
        in_prefix = np.arange(len(word_ranks)) < np.repeat(
            starts + prefix_lengths, sizes
        )
        tokens = (sort_keys[word_ranks[in_prefix]] >> 24).astype(np.int64)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(line_indices[starts]),
                "line_no": batch["line_no"].take(line_indices[starts]),
                "size": sizes.astype(np.int32),
                "bitmap": _build_bitmaps(low, sizes),
                "prefix": pa.ListArray.from_arrays(
                    _lengths_to_offsets(prefix_lengths), tokens
                ),
                "high": np.add.reduceat(high, starts).view(np.int64),
                "low": np.add.reduceat(low, starts).view(np.int64),
            }
        )


def _build_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    exponents = np.ceil(
        np.log2(np.clip(sizes / _WORDS_PER_INTEGER, 1, _MAX_BITMAP_INTEGERS))
    ).astype(np.int64)
    widths = 64 << exponents
    offsets = _lengths_to_offsets(8 << exponents)
    bit_indices = np.repeat(8 * offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    packed_bits = np.packbits(
        np.bincount(bit_indices, minlength=widths.sum()).astype(np.uint8) & 1
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(packed_bits)],
    )


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths)).astype(np.int32)
