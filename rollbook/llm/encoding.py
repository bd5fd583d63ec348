"""Encode batches of texts as token ids with the ``tokenizers`` library.

A byte-level BPE token never spans a word and the following space. A text can therefore be split before those spaces
and its chunks encoded independently, with the same result. Most chunks are frequent words, so each distinct chunk is
encoded once and cached. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_TOKEN_IDS_TYPE = pa.large_list(pa.int32())

# A cached word takes about 50 bytes, but a chunk of text without spaces can be arbitrarily long. When the cache
# is full, the newer half is evicted, since the older half holds the frequent words.
_MOST_PIECES = 1_500_000
_MOST_BYTES = 36 << 20
_CHUNKS_PER_CALL = 256


class Encoder:
    """Encodes texts with the tokenizer in the JSON ``definition``, without adding special tokens or truncating."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _supports_chunked_encoding(json.loads(definition))
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_pieces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``chunks``, encoding and caching any misses."""
        while (
            len(self._pieces) > _MOST_PIECES
            or self._pieces.nbytes + self._ids.nbytes > _MOST_BYTES
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        input_indices = pc.index_in(self._pieces, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_pieces(misses)])
        return cache_indices

    def _encode_pieces(self, chunks: pa.Array) -> pa.LargeListArray:
        """Encode chunks in batches, then recover the chunk boundaries from the token byte lengths."""
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = (
            [words[start : start + _CHUNKS_PER_CALL]]
            for start in range(0, len(words), _CHUNKS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        results = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(results), np.int32)
        end_bytes = np.cumsum(pc.binary_length(chunks).to_numpy())
        end_indices = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), end_bytes, side="right"
        )
        return pa.LargeListArray.from_arrays(np.append(0, end_indices), ids)


@lru_cache(maxsize=1)
def task_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, which keeps its cache across tasks and is single-threaded by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _supports_chunked_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        map(
            model.get,
            ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    spans_chunks = any(
        token["lstrip"]
        or token["rstrip"]
        or " " in token["content"]
        or not token["content"].isascii()
        for token in definition["added_tokens"]
    )
    has_every_byte = (
        model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    return bool(
        is_byte_level
        and has_every_byte
        and not (alters_text or alters_tokens or spans_chunks)
    )


@lru_cache(maxsize=1)
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(0x10000))):
        *leading, last = character.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened chunks of all texts and each text's offset into them, ending with the total chunk count."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = ~_build_whitespace_suffix_table()[
        data[spaces - 2], data[spaces - 1]
    ]
    is_split[bounds] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.Array.from_buffers(
        pa.large_string(),
        len(splits) - 1,
        [None, pa.py_buffer(splits), pa.py_buffer(data)],
    )
    return chunks, np.searchsorted(splits, bounds)
