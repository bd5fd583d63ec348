"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Items and documents are turned into templates, and their windows are joined by hash. Matches at the same offset
form an alignment, which pairs each slot of the item with the value that fills it in the document. A question with
new parameters renames consistently: one value always becomes the same other value. Text that merely has the same
shape does not, and its alignment is discarded. So is one that has almost no literal words in all, such as a row of
numbers. What the remaining alignments cover of an item decides.

Both sides are also read as plain words, without slots. So a word-for-word window always counts, even where a word
next to it runs into one of its names, or the text around it is renamed inconsistently.

Documents are scanned once, and only their matching windows are stored or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import join_on_row_key, pack_with_row_key, unpack_rows
from rollbook.llm.templates import canonical_slot_value, with_template
from rollbook.operators.lookup import Lookup, join_lookups, join_lookups_with_aqe
from rollbook.sources.scratch import materialize, materialize_with_metrics

# Maximum number of benchmark windows to broadcast, at one hash each. Larger benchmarks use a shuffle join.
MAX_BROADCAST_WINDOWS = 4_000_000


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds. An item matches at ``enough_tokens`` matched tokens or ``enough_share`` token coverage.

    Items shorter than ``window`` must match in full; those under ``min_item_tokens`` are too short to be evidence.
    A multi-word name or number occupies one position in a window, but otherwise counts as one token per word.
    An alignment must contain at least half a window's worth of literal words in total.
    """

    window: int = 8
    enough_tokens: int = 13
    enough_share: float = 0.6
    min_consistency: float = 0.8
    min_item_tokens: int = 4


DEFAULT_SETTINGS = MatchSettings()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated`` and the sorted ``item_ids`` of matched items.

    ``matched_tokens``, ``item_share`` and ``changed_slots`` describe the best-covered item, with ties broken by the
    fewest changed slots. ``benchmark`` must have ``item_id`` and ``text`` columns.

    Null and empty texts never match on either side, and long texts are searched in full. Duplicate documents each
    produce a row, and null ids are preserved. Duplicate items are listed once; items with a null id are matched but not
    listed. Other columns are ignored. Empty input produces empty output, and an empty benchmark flags no documents.
    """
    rows = pack_with_row_key(documents)
    return join_on_row_key(
        rows.select("row_key", "original.doc_id"),
        _find_contaminated_rows(rows, benchmark, settings),
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        *(
            f"coalesce(best.{name}, 0) AS {name}"
            for name in ("matched_tokens", "item_share", "changed_slots")
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    rows = pack_with_row_key(documents)
    return unpack_rows(
        join_on_row_key(
            rows,
            _find_contaminated_rows(rows, benchmark, settings).select("row_key"),
            "left_anti",
        )
    )


def _find_contaminated_rows(
    rows: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    index, metrics = materialize_with_metrics(
        _benchmark_windows(benchmark, settings),
        "benchmark-windows",
        total=F.count("*"),
        bare=F.count_if("is_bare"),
        widths=F.collect_set("width"),
    )
    widths = F.explode(F.lit(sorted(metrics["widths"]) or [settings.window]))
    windows = _sliding_windows(
        _template_variants(
            with_template(rows.select("row_key", "original.text"))
        ).withColumn("width", widths)
    )
    benchmark_hashes = index.select("shape").distinct()
    if metrics["total"] <= MAX_BROADCAST_WINDOWS:
        hits = join_lookups_with_aqe(
            windows, Lookup(F.broadcast(benchmark_hashes), "shape", "left_semi")
        )
    else:
        hits = join_lookups(windows, Lookup(benchmark_hashes, "shape", "left_semi"))
    stored_hits = materialize(
        hits.select("row_key", "start", "shape", "found"), "benchmark-hits"
    )

    matches = join_lookups(stored_hits, Lookup(index.filter("NOT is_bare"), "shape"))
    if metrics["bare"]:
        matches = matches.unionByName(
            _match_slot_only_windows(matches, stored_hits, index.filter("is_bare"))
        )
    coverage = _compute_coverage(matches, settings)
    is_match = (F.col("matched_tokens") >= settings.enough_tokens) | (
        F.col("item_share") >= settings.enough_share
    )
    item_ids = F.expr("sort_array(collect_set(item_id)) AS item_ids")
    best_match = F.expr(
        "max(struct(matched_tokens, item_share, -changed_slots AS sameness, changed_slots)) AS best"
    )
    return materialize(
        coverage.filter(is_match).groupBy("row_key").agg(item_ids, best_match),
        "contaminated",
    )


def _template_variants(templates: DataFrame) -> DataFrame:
    """Emit each template twice: unchanged, and as an ``is_plain`` variant in which every word is a literal token."""
    plain = {
        "tokens": "words",
        "template": "transform(words, w -> xxhash64(w))",
        "bounds": "sequence(0, size(words))",
    }
    variant_cols = {
        name: F.expr(f"if(is_plain, {expr}, {name})") for name, expr in plain.items()
    }
    return (
        templates.withColumn("is_plain", F.explode(F.lit([False, True])))
        .withColumns(variant_cols)
        .drop("words")
    )


def _sliding_windows(templates: DataFrame) -> DataFrame:
    """Emit each window of ``width`` tokens with its ``start``, template hash (``shape``) and tokens (``found``)."""
    starts = templates.selectExpr(
        "*", "explode(sequence(1, greatest(size(template) - width + 1, 1))) AS start"
    )
    return starts.selectExpr(
        "*",
        "xxhash64(is_plain, slice(template, start, width)) AS shape",
        "slice(tokens, start, width) AS found",
    )


def _benchmark_windows(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Build the item windows: plain, with names masked, and with names unmasked to catch differently cased copies."""
    items = benchmark.select("item_id", F.xxhash64("text").alias("item_hash"), "text")
    variants = _template_variants(
        with_template(items).unionByName(with_template(items, mask_names=False))
    )
    # A length filter would be pushed down below the template projection and recompute the template for every word.
    widths = f"if(size(tokens) < {settings.min_item_tokens}, array(), array(least(size(tokens), {settings.window})))"
    with_width = variants.withColumn("item_tokens", F.array_max("bounds")).withColumn(
        "width", F.explode(F.expr(widths))
    )
    slots = "zip_with(slice(template, start, width), found, (code, token) -> if(code = xxhash64(token), NULL, token))"
    windows = _sliding_windows(with_width).withColumn("slots", F.expr(slots))
    return windows.selectExpr(
        *(
            "item_id",
            "item_hash",
            "item_tokens",
            "is_plain",
            "start AS item_start",
            "width",
            "shape",
            "slots",
        ),
        "sequence(bounds[start - 1] + 1, bounds[start + width - 1]) AS item_places",
        "transform(slots, (slot, offset) -> if(slot IS NULL, bounds[start + offset], NULL)) AS literal_places",
        "size(array_compact(slots)) = width AS is_bare",
    ).distinct()


def _match_slot_only_windows(
    matches: DataFrame, hits: DataFrame, bare: DataFrame
) -> DataFrame:
    """Match the slot-only (``bare``) windows within the alignments already found in ``matches``.

    No other alignment contains a literal word, so there is no need to cross join all number sequences.
    """
    anchors = matches.filter("NOT is_plain").selectExpr(
        "row_key", "item_hash", "start - item_start AS shift"
    )
    candidates = join_lookups(
        materialize(anchors.distinct(), "benchmark-alignments"),
        Lookup(bare, "item_hash"),
    )
    aligned = candidates.withColumn("start", F.expr("item_start + shift")).drop("shift")
    return aligned.join(hits, ["row_key", "start", "shape"])


def _compute_coverage(matches: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compute coverage per document and item from consistent alignments. Collected sets are bounded by item size."""
    group_cols = ("row_key", "item_id", "item_hash", "item_tokens")
    tokens = matches.selectExpr(
        *group_cols,
        "is_plain",
        "width",
        "start - item_start AS shift",
        "inline(arrays_zip(item_places, literal_places, slots, found)) AS (place, literal_place, slot, filler)",
    ).withColumns(
        {side: canonical_slot_value(F.col(side)) for side in ("slot", "filler")}
    )
    alignments = tokens.groupBy(*group_cols, "is_plain", "shift").agg(
        F.expr("collect_set(place) AS places"),
        F.expr("2 * size(collect_set(literal_place)) >= min(width) AS says_enough"),
        F.expr(
            "collect_set(struct(slot, filler)) FILTER (WHERE slot IS NOT NULL) AS bindings"
        ),
    )
    covered = alignments.filter(
        F.col("says_enough") & _is_one_to_one(F.col("bindings"), settings)
    ).selectExpr(
        *group_cols,
        "size(filter(bindings, b -> b.slot <> b.filler)) AS changed",
        "explode(places) AS place",
    )
    is_verbatim = (
        "size(collect_set(place) FILTER (WHERE changed = 0)) = size(collect_set(place))"
    )
    counts = (
        F.expr("size(collect_set(place)) AS matched_tokens"),
        F.expr(f"if({is_verbatim}, 0, max(changed)) AS changed_slots"),
    )
    return (
        covered.groupBy(*group_cols)
        .agg(*counts)
        .withColumn("item_share", F.expr("matched_tokens / item_tokens"))
    )


def _is_one_to_one(bindings: Column, settings: MatchSettings) -> Column:
    """Check that distinct values per binding reach ``min_consistency`` on both sides (1.0 for a one-to-one mapping)."""
    distinct_count = F.least(
        *(F.size(F.array_distinct(bindings[side])) for side in ("slot", "filler"))
    )
    return distinct_count >= settings.min_consistency * F.size(bindings)
