"""Candidate generation for an exact Jaccard similarity join of word sets (Xiao et al., "PPJoin", WWW 2008).

Each set is indexed by its prefix tokens, and only postings with the same token are compared (prefix filter). A pair
is a candidate if the set sizes are close enough (length filter), enough words follow the token in both (positional
filter), and their bitmap Hamming distance is within the allowed word difference. No filter drops a true match.

To mitigate skew, the postings of a frequent token are split into tiles of bounded size and spread across tasks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.tasks import iter_range_pairs
from rollbook.llm.word_sets import may_exceed_count
from rollbook.operators.lookup import Lookup, join_lookups, join_lookups_with_aqe
from rollbook.operators.sizing import num_shuffle_partitions
from rollbook.sources.scratch import materialize, materialize_with_metrics

TILE_SIZE = 1024

# Small tiles are passed to Python workers in bundles of about this many postings.
_BUNDLE_SIZE = 50_000

# Broadcast up to this many query tokens (four numbers each) to filter the postings without a shuffle.
_MAX_BROADCAST_TOKENS = 2_000_000

# Role bit flags: a posting can be the later side of a pair, the earlier side, or both.
_LATER, _EARLIER = 1, 2

_POSTING_COLUMNS = ("row_key", "line_no", "size", "place", "bitmap", "roles")
_LINE_ID_TYPE = "struct<row_key: bigint, line_no: int>"

# Batches of candidate pairs: later posting indices, earlier posting indices and bitmap distances.
_Candidates = Iterator[list[np.ndarray]]


@dataclass(frozen=True)
class SetSimilarityJoin:
    """Jaccard join whose results identify ``later`` and ``earlier`` lines by a ``(row_key, line_no)`` struct."""

    threshold: Fraction
    tile_size: int = TILE_SIZE

    def best_candidates(self, word_sets: DataFrame, postings: int) -> DataFrame:
        """Return each set's most likely earlier match among the sets that share a tile with it, in linear time.

        ``has_more`` flags sets that may have other candidates. For those sets, ``earlier`` may be null.
        """
        frequent_postings = _postings(word_sets).filter(
            may_exceed_count(F.col("token"), self.tile_size)
        )
        skewed_tokens = materialize(
            self._blocks(frequent_postings, "blocks").filter("blocks > 1"),
            "crowded-tokens",
        )
        tiled = join_lookups(
            _postings(word_sets), Lookup(skewed_tokens, "token", "left")
        ).selectExpr(
            "*",
            f"{_block_id_expr('coalesce(blocks, 1)')} AS tile",
            f"{_LATER | _EARLIER}Y AS roles",
        )
        pairs = self._search(
            _with_tile_key(tiled),
            postings,
            _closest_candidates,
            f"later {_LINE_ID_TYPE}, earlier {_LINE_ID_TYPE}, distance bigint",
        )
        skewed_lines = join_lookups(
            frequent_postings, Lookup(skewed_tokens, "token", "left_semi")
        ).selectExpr("struct(row_key, line_no) AS later")
        candidates = pairs.unionByName(skewed_lines, allowMissingColumns=True)
        return candidates.groupBy("later").agg(
            F.expr("min_by(earlier, distance) AS earlier"),
            F.expr(
                "bool_or(earlier IS NULL) OR min(earlier) <> max(earlier) AS has_more"
            ),
        )

    def suspects(self, query_sets: DataFrame, word_sets: DataFrame) -> DataFrame:
        """Return the postings of candidate pairs between a set in ``query_sets`` and an earlier one in ``word_sets``.

        For each token, both sides are split into blocks, and every query block is compared with every index block.
        """
        query_postings, (numerator, denominator) = (
            _postings(query_sets),
            self.threshold.as_integer_ratio(),
        )
        bound_exprs = (
            "min(size) AS shortest",
            "max(size) AS longest",
            "max(row_key) AS last_key",
        )
        query_tokens, metrics = materialize_with_metrics(
            self._blocks(query_postings, "across", *bound_exprs),
            "asked",
            tokens=F.count("*"),
        )
        within_bounds = f"size * {denominator}L >= shortest * {numerator}L AND size * {numerator}L <= longest * {denominator}L AND row_key <= last_key"
        if metrics["tokens"] <= _MAX_BROADCAST_TOKENS:
            filtered_postings = join_lookups_with_aqe(
                _postings(word_sets),
                Lookup(F.broadcast(query_tokens), "token", "left_semi", within_bounds),
            )
        else:
            filtered_postings = join_lookups(
                _postings(word_sets),
                Lookup(query_tokens, "token", "left_semi", within_bounds),
            )
        index_postings = materialize(filtered_postings, "postings")

        grids, metrics = materialize_with_metrics(
            query_tokens.join(self._blocks(index_postings, "down"), "token"),
            "token-grids",
            postings=F.expr(
                "coalesce(sum(across_postings * down + down_postings * across), 0)"
            ),
        )
        later = join_lookups(query_postings, Lookup(grids, "token")).selectExpr(
            "*",
            f"{_block_id_expr('across')} AS x",
            "explode(sequence(0, down - 1)) AS y",
            f"{_LATER}Y AS roles",
        )
        earlier = join_lookups(index_postings, Lookup(grids, "token")).selectExpr(
            "*",
            "explode(sequence(0, across - 1)) AS x",
            f"{_block_id_expr('down')} AS y",
            f"{_EARLIER}Y AS roles",
        )
        tiled = _with_tile_key(
            later.unionByName(earlier).selectExpr("*", "x * down + y AS tile"),
            "previous",
        )
        return self._search(
            tiled,
            metrics["postings"],
            _filter_candidate_postings,
            tiled.schema.toNullable().toDDL(),
        )

    def matches_among(self, candidate_postings: DataFrame, num_words: int) -> DataFrame:
        """Return the ``later`` lines that match another in their tile. Postings must include the line's ``words``."""
        return self._search(
            candidate_postings,
            num_words // 10,
            self._confirmed,
            f"later {_LINE_ID_TYPE}",
        ).distinct()

    def _blocks(self, postings: DataFrame, alias: str, *extra_aggs: str) -> DataFrame:
        count_exprs = (
            f"ceil(count(*) / {self.tile_size}) AS {alias}",
            f"count(*) AS {alias}_postings",
        )
        return postings.groupBy("token").agg(*map(F.expr, (*count_exprs, *extra_aggs)))

    def _search(
        self, tiled: DataFrame, postings: int, process_candidates: Callable, schema: str
    ) -> DataFrame:
        """Apply ``process_candidates`` to each bundle's postings and the candidate pairs within its tiles."""

        def search_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bundle = pa.Table.from_batches(batches).drop_columns("bundle")
            bundle = bundle.take(
                np.lexsort([bundle[name].to_numpy() for name in ("size", "tile")])
            ).combine_chunks()
            return process_candidates(
                bundle, _generate_candidates(bundle, self.threshold)
            )

        num_bundles = max(
            4 * num_shuffle_partitions(tiled.sparkSession), postings // _BUNDLE_SIZE
        )
        bundled = tiled.withColumn(
            "bundle", F.pmod(F.xxhash64("tile"), F.lit(num_bundles))
        )
        return bundled.groupBy("bundle").applyInArrow(search_bundle, schema)

    def _confirmed(
        self, postings: pa.Table, candidates: _Candidates
    ) -> Iterator[pa.RecordBatch]:
        get_word_set = lru_cache(4 * self.tile_size)(
            lambda idx: set(postings["words"][idx].as_py().split(" "))
        )
        matched, (numerator, denominator) = (
            np.zeros(len(postings), bool),
            self.threshold.as_integer_ratio(),
        )
        for later, earlier, _ in candidates:
            for later_idx, earlier_idx in zip(
                *_filter_arrays(~matched[later], later, earlier)
            ):
                if not matched[later_idx]:
                    later_words = get_word_set(later_idx)
                    earlier_words = get_word_set(earlier_idx)
                    matched[later_idx] = (
                        len(later_words & earlier_words) * (numerator + denominator)
                        >= (len(later_words) + len(earlier_words)) * numerator
                    )
        yield pa.record_batch({"later": _line_ids(postings).filter(matched)})


def _postings(word_sets: DataFrame) -> DataFrame:
    """Explode each prefix into one row per token with its ``previous`` token, skipping words that occur only once."""
    postings = word_sets.selectExpr("*", "posexplode(prefix) AS (place, token)").filter(
        may_exceed_count(F.col("token"), 1)
    )
    return postings.selectExpr(
        "* EXCEPT (prefix)", "coalesce(get(prefix, place - 1), -1) AS previous"
    )


def _block_id_expr(num_blocks_expr: str) -> str:
    return f"pmod(xxhash64(token, row_key, line_no), {num_blocks_expr})"


def _with_tile_key(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        "if(tile = 0, token, xxhash64(token, tile)) AS tile",
        *_POSTING_COLUMNS,
        *extra_cols,
    )


def _generate_candidates(postings: pa.Table, threshold: Fraction) -> _Candidates:
    """Yield the pairs that pass all filters. ``postings`` must be sorted by tile and size."""
    tile, row_key, line_no, size, position, roles = (
        postings[name].to_numpy().astype(np.int64)
        for name in ("tile", "row_key", "line_no", "size", "place", "roles")
    )
    previous_token = (
        postings["previous"].to_numpy() if "previous" in postings.column_names else None
    )
    numerator, denominator = threshold.as_integer_ratio()

    # A match needs an overlap of numerator / (numerator + denominator) of the combined set sizes, and only the words
    # from this token onward can contribute. This bounds the other set's size, so candidates form a contiguous range.
    max_match_size = (size - position) * (numerator + denominator) // numerator - size
    tile_base = np.cumsum(np.diff(tile, prepend=tile[0]) != 0) << 40
    starts = np.arange(len(size)) + 1
    stops = np.searchsorted(tile_base + size, tile_base + max_match_size, side="right")

    for short, long in iter_range_pairs(starts, np.maximum(stops - starts, 0)):
        short, long = _filter_arrays(size[short] <= max_match_size[long], short, long)
        if previous_token is not None:
            # Skip pairs that also share the previous token, since they are compared under that token.
            short, long = _filter_arrays(
                (previous_token[short] != previous_token[long])
                | (position[short] == 0),
                short,
                long,
            )
        distance = _bitmap_distance(postings["bitmap"].chunk(0), short, long)
        is_close = distance * (denominator + numerator) <= (
            size[short] + size[long]
        ) * (denominator - numerator)
        short, long, distance = _filter_arrays(is_close, short, long, distance)

        same_row = row_key[short] == row_key[long]
        short_is_later = np.where(
            same_row, line_no[short] > line_no[long], row_key[short] > row_key[long]
        )
        later = np.where(short_is_later, short, long)
        earlier = np.where(short_is_later, long, short)
        has_valid_roles = (roles[later] & _LATER > 0) & (roles[earlier] & _EARLIER > 0)
        are_distinct_lines = ~same_row | (line_no[short] != line_no[long])
        yield _filter_arrays(
            has_valid_roles & are_distinct_lines, later, earlier, distance
        )


def _closest_candidates(
    postings: pa.Table, candidates: _Candidates
) -> Iterator[pa.RecordBatch]:
    """Yield up to two closest candidates per posting and batch. The second signals that there is more than one."""
    line_ids = _line_ids(postings)
    for later, earlier, distance in candidates:
        order = np.argsort(later << 32 | distance)
        rank = np.arange(len(order)) - np.searchsorted(later[order], later[order])
        later, earlier, distance = _filter_arrays(
            order[rank < 2], later, earlier, distance
        )
        yield pa.record_batch(
            {
                "later": line_ids.take(later),
                "earlier": line_ids.take(earlier),
                "distance": distance,
            }
        )


def _filter_candidate_postings(
    postings: pa.Table, candidates: _Candidates
) -> Iterator[pa.RecordBatch]:
    is_candidate = np.zeros(len(postings), bool)
    for later, earlier, _ in candidates:
        is_candidate[later] = is_candidate[earlier] = True
    yield from postings.filter(is_candidate).to_batches()


def _line_ids(postings: pa.Table) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [postings[name].chunk(0) for name in _POSTING_COLUMNS[:2]], _POSTING_COLUMNS[:2]
    )


def _filter_arrays(selector: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [array[selector] for array in arrays]


def _bitmap_distance(
    bitmaps: pa.Array, short: np.ndarray, long: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance after XOR-folding the wider bitmap, a lower bound on differing words."""
    _, offsets, data = bitmaps.cast(pa.binary()).buffers()
    starts = np.frombuffer(offsets, np.int32, len(bitmaps) + 1) // 8
    packed_bits = np.frombuffer(data, np.uint64, starts[-1])
    widths = np.diff(starts)
    width_keys = widths[short] << 8 | widths[long]
    distance = np.empty(len(short), np.int64)
    for width_key in np.flatnonzero(np.bincount(width_keys)):
        pairs, (short_width, long_width) = np.flatnonzero(
            width_keys == width_key
        ), divmod(width_key, 256)
        diff_bits = packed_bits[starts[short[pairs], None] + np.arange(short_width)]
        for fold_offset in range(0, long_width, short_width):
            diff_bits ^= packed_bits[
                starts[long[pairs], None]
                + np.arange(fold_offset, fold_offset + short_width)
            ]
        distance[pairs] = np.bitwise_count(diff_bits).sum(axis=1)
    return distance
