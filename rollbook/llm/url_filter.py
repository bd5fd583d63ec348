"""URL filtering with manual rules, falling back to a tree of path templates learned per host.

The tree is built one path level at a time:

1. Numbers and ids within segments are replaced with ``{n}`` and ``{id}``.
2. A segment that is rare among its parent's URLs is treated as a variable and replaced with the wildcard ``*``.
3. Branches whose bad-label rate does not differ significantly from their siblings' are merged into ``*``. Those
   that do differ are bucketed by rate and merged as ``{first..last}``. Merged branches pool their counts at all
   deeper levels.

A template is blocked if its purity, the bad-label rate smoothed towards the global rate, reaches the threshold.

The tree is built from counts per distinct path, so hosts with many URLs are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import pack_rows, unpack_rows
from rollbook.llm.text import lower_ascii, null_to_empty
from rollbook.operators.lookup import Lookup, join_lookups, join_lookups_with_aqe
from rollbook.operators.rows import sum_by, union_all
from rollbook.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_IDENTIFIER = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_COUNT_COLUMNS = ("urls", "labelled", "bad")

# Significant branches are merged if their bad-label rates round to the same multiple of 1 / _RATE_STEPS.
_RATE_STEPS = 4

# Sentinel bucket for branches that do not differ significantly from their siblings.
_ORDINARY = -1


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning the path template tree.

    Segments with fewer than ``min_urls`` URLs become wildcards. If ``max_depth`` is set, the remainder of a path is
    treated as a single segment at that depth.
    """

    min_urls: int = 3
    max_depth: int | None = None
    critical_z: float = 2.58
    prior_labels: float = 4.0
    block_purity: float = 0.6


DEFAULT_SETTINGS = TreeSettings()


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Classify each page's ``url``, adding ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    ``labels`` has ``url`` and ``is_bad`` columns; rows with a null ``is_bad`` are ignored. The longest matching rule
    takes precedence, with ties going to block rules. If no rule matches, the template determines the verdict, and
    unlabelled templates are allowed. A URL that is null or lacks ``://`` has an empty host and path, and long URLs
    are not truncated. Duplicate rows are preserved and counted individually. The new columns replace any with the
    same name, and empty input produces empty output.
    """
    parsed = pack_rows(pages).withColumns(_parse_url(F.col("original.url")))
    valid_labels = labels.filter("is_bad IS NOT NULL").select(
        _parse_url(F.col("url"))["place"].alias("place"), "is_bad"
    )
    path_counts = sum_by(
        ["place"],
        _COUNT_COLUMNS,
        parsed.selectExpr("place", "1 AS urls"),
        valid_labels.selectExpr("place", "1 AS labelled", "int(is_bad) AS bad"),
    )
    scored = join_lookups(
        parsed, Lookup(_classify_paths(path_counts, settings), "place", "left")
    ).withColumn("fit", _best_matching_rule(rules))
    template_verdict = F.when(F.col("is_blocked"), BLOCK).otherwise(ALLOW)
    classified = scored.withColumns(
        {
            "rule": F.col("fit.name"),
            "verdict": F.coalesce("fit.verdict", template_verdict),
        }
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "template", "purity"
    )


def url_path(url: Column) -> Column:
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def _parse_url(url: Column) -> dict[str, Column]:
    """Extract ``host``, ``path`` and ``place``, which is the host plus the path with its numbers and ids masked."""
    host = lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = url_path(url)
    masked_path = F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    return {"host": host, "path": path, "place": F.concat(host, masked_path)}


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _classify_paths(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Map each ``place`` to its ``template`` and that template's ``purity`` and ``is_blocked`` flag."""
    parts = F.split(
        "place", "/", -1 if settings.max_depth is None else settings.max_depth + 1
    )
    unfinished_count = F.expr("count_if(size(rest) > 0)")
    paths, initial_metrics = materialize_with_metrics(
        paths.withColumns(
            {"template": parts[0], "rest": F.slice(parts, 2, F.size(parts))}
        ),
        "url-paths",
        unfinished=unfinished_count,
        bad_share=F.expr("coalesce(try_divide(sum(bad), sum(labelled)), 0)"),
    )
    pass_results, metrics = [paths], initial_metrics
    while metrics["unfinished"]:
        extended = _extend_templates(paths.filter("size(rest) > 0"), settings)
        paths, metrics = materialize_with_metrics(
            extended, "url-paths", unfinished=unfinished_count
        )
        pass_results.append(paths)
    paths = union_all(pass_results).filter("size(rest) = 0")

    purity = (F.col("bad") + settings.prior_labels * initial_metrics["bad_share"]) / (
        F.col("labelled") + settings.prior_labels
    )
    is_blocked = (F.col("labelled") > 0) & (purity >= settings.block_purity)
    templates = sum_by(["template"], _COUNT_COLUMNS, paths).select(
        "template", purity.alias("purity"), is_blocked.alias("is_blocked")
    )
    return materialize(
        join_lookups(paths.select("place", "template"), Lookup(templates, "template")),
        "url-templates",
    )


def _extend_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from each path's ``rest`` to its ``template`` as branch names, up to and including the next split.

    Until a template splits, its paths are siblings at every level. All levels can therefore be tested at once, and
    the number of passes depends on the number of splits along a path rather than its length.
    """
    # Use hashes as keys to avoid copying the full path and template into every exploded segment row.
    hashed = paths.withColumns(
        {"path_key": F.unhex(F.sha2("place", 256)), "stem": F.sha2("template", 256)}
    )
    segments = hashed.selectExpr(
        "path_key", "stem", *_COUNT_COLUMNS, "posexplode(rest) AS (level, segment)"
    )
    segment_branches = _with_branches(
        segments.withColumn("parent", F.concat_ws("/", "stem", "level")), settings
    )
    routes = segment_branches.groupBy("path_key").agg(
        F.expr("sort_array(collect_list(struct(level, branch))).branch AS route"),
        F.expr(
            "int(coalesce(min(level + 1) FILTER (WHERE size(names) > 1), count(*))) AS taken"
        ),
    )
    return join_lookups_with_aqe(
        hashed, Lookup(routes.hint("merge"), "path_key")
    ).selectExpr(
        "place",
        *_COUNT_COLUMNS,
        "concat_ws('/', template, slice(route, 1, taken)) AS template",
        "slice(rest, taken + 1, size(rest)) AS rest",
    )


def _with_branches(df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add the ``branch`` that each ``segment`` belongs to, and the ``names`` of all branches of its ``parent``."""
    segment_counts = sum_by(
        ["parent", "segment"],
        _COUNT_COLUMNS,
        df.withColumn("urls", F.greatest("urls", "labelled")),
    )
    generalised = segment_counts.withColumn(
        "segment", F.expr(f"if(urls >= {settings.min_urls}, segment, '*')")
    )
    branches = materialize(
        sum_by(["parent", "segment"], _COUNT_COLUMNS, generalised), "url-branches"
    )
    bucketed = materialize(_bucket_segments(branches, settings), "url-grades")

    node_key = F.concat_ws("/", "parent", "segment")
    bucket_lookup = Lookup(
        bucketed.select(node_key.alias("node"), "step"), "node", "left"
    )
    joined = join_lookups(
        df.withColumn("node", node_key),
        bucket_lookup,
        Lookup(_merge_similar_branches(bucketed), "parent"),
    )
    return joined.withColumn("branch", F.expr("names[coalesce(step, wildcard_step)]"))


def _bucket_segments(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign each ``segment`` to a bad-label rate bucket (``step``).

    The ``parent`` totals are joined in, so siblings do not need to be in the same partition.
    """
    parent_stats = branches.groupBy("parent").agg(
        F.expr("sum(labelled) AS parent_labelled"),
        F.expr("try_divide(sum(bad), sum(labelled)) AS rate"),
    )
    label_share = F.try_divide("labelled", "parent_labelled")
    branch_stats = join_lookups(branches, Lookup(parent_stats, "parent")).withColumn(
        "share", label_share
    )
    # Two-proportion z-test of each branch against all of its siblings combined.
    variance = "labelled * rate * (1 - rate) * (1 - share)"
    is_significant = f"share < 1 AND pow(bad - labelled * rate, 2) > {settings.critical_z**2}D * {variance}"
    bucket_expr = f"if({is_significant}, int(round({_RATE_STEPS} * bad / labelled)), {_ORDINARY}) AS step"
    return branch_stats.selectExpr("parent", "segment", bucket_expr)


def _merge_similar_branches(bucketed: DataFrame) -> DataFrame:
    """For each ``parent``, return its merged branch ``names`` by bucket and the ``wildcard_step`` of rare segments."""
    buckets = bucketed.groupBy("parent", "step").agg(
        F.expr("min(segment) AS low"),
        F.expr("max(segment) AS high"),
        F.expr("any(segment = '*') AS has_wildcard"),
    )
    merged_name_expr = (
        f"if(step = {_ORDINARY}, '*', concat('{{', low, '..', high, '}}'))"
    )
    return buckets.groupBy("parent").agg(
        F.expr(
            f"map_from_entries(collect_list(struct(step, if(low = high, low, {merged_name_expr})))) AS names"
        ),
        F.expr("max(step) FILTER (WHERE has_wildcard) AS wildcard_step"),
    )
