"""Sample a corpus to target mixture weights within a token budget.

Documents are grouped into a hierarchy, such as domain, language, source. Each node splits its budget among its
children by weight. A child that cannot fill its share is capped at its capacity, and the shortfall is redistributed
to its siblings. If they are also at capacity, the shortfall is redistributed one level up.

Each leaf orders its documents by a seeded hash that differs per epoch, and takes the shortest prefix across epochs
that meets its budget. The cutoff is located with a histogram to avoid a full sort: a leaf of n documents puts about
sqrt(n) rows in one window partition. Texts are filtered in place, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.rows import pack_with_row_key, unpack_rows
from rollbook.llm.text import split_words
from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.sources.scratch import materialize, materialize_with_metrics

_MAX_RANK = 2**62 - 1


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy, with weights for the values of ``column``.

    Null and unlisted values get the default weight ``otherwise``. If ``groups`` is set, each named group of values
    is a node instead, and all other values share one unnamed node.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    otherwise: float = 1.0
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min([self.otherwise, *self.weights.values()]) < 0:
            raise ValueError(f"the weights of {self.column} must not be negative")

    def node_of(self, row: Column) -> Column:
        value = row[self.column].cast("string")
        group_cases = [
            F.when(value.isin(list(members)), name)
            for name, members in self.groups.items()
        ]
        return F.coalesce(*group_cases) if group_cases else value

    def weight_of(self, node: Column) -> Column:
        weight_cases = (
            F.when(node == name, float(weight)) for name, weight in self.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(float(self.otherwise)))


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture sampling settings. The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count.

    Token counts are read from ``token_column`` if set, and default to word counts. Each document is sampled at most
    ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    token_column: str | None = None


def sample_mixture(
    documents: DataFrame, config: MixtureConfig, *, number_epochs: bool = True
) -> DataFrame:
    """Return each sampled row once per epoch that selects it.

    If ``number_epochs`` is true, a zero-based ``epoch`` column is added or replaced.

    Texts are never truncated, so a leaf may exceed its budget by less than one document. If the budget exceeds total
    capacity, every document with a positive weight is sampled ``max_epochs`` times. Null is a regular value at every
    level. Null and empty texts count as zero tokens and are included if they fall within the sampled prefix. Rows
    with duplicate or null ids are separate documents, and ties in the seeded order go to the smaller id. Empty input
    returns an empty DataFrame.
    """
    rows = _assign_leaves(documents, config)
    token_counts = _count_tokens(rows, config)
    budgets = _allocate_budgets(token_counts, config).selectExpr(
        "leaf",
        "budget div greatest(tokens, 1) AS full_epochs",
        "budget % greatest(tokens, 1) AS rest",
        f"{_MAX_RANK} div ceil(sqrt(documents)) + 1 AS bin_width",
    )
    sampling_plan = materialize(
        budgets.join(
            _partial_epoch_cutoffs(token_counts, budgets, config), "leaf", "left"
        ),
        "mixture",
    )
    in_partial_epoch = F.coalesce(
        _sampling_rank(config) <= F.col("last_turn"), F.lit(False)
    )
    rows_with_plan = join_lookups(
        rows, Lookup(sampling_plan, "leaf"), profile=token_counts
    )
    rows_with_epochs = rows_with_plan.withColumn(
        "epochs", F.col("full_epochs") + in_partial_epoch.cast("int")
    )
    sampled_rows = rows_with_epochs.filter("epochs > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, int(epochs) - 1))")
    )
    return (
        unpack_rows(sampled_rows, "epoch")
        if number_epochs
        else unpack_rows(sampled_rows)
    )


def compute_leaf_budgets(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the allocation that ``sample_mixture`` would target.

    Each row has a ``leaf`` (an array of node names), its ``documents`` and ``tokens`` counts, and its ``budget``.
    """
    return _allocate_budgets(
        _count_tokens(_assign_leaves(documents, config), config), config
    )


def _assign_leaves(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    return pack_with_row_key(documents).withColumn(
        "leaf", F.array(*(level.node_of(F.col("original")) for level in config.levels))
    )


def _count_tokens(rows: DataFrame, config: MixtureConfig) -> DataFrame:
    token_count = (
        F.col("original")[config.token_column]
        if config.token_column
        else F.size(split_words("original.text"))
    )
    return materialize(
        rows.select(
            "row_key", "leaf", F.greatest(token_count, F.lit(0)).alias("tokens")
        ),
        "token-counts",
    )


def _allocate_budgets(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    leaf_counts = token_counts.groupBy("leaf").agg(
        F.expr("count(*) AS documents"), F.expr("sum(tokens) AS tokens")
    )
    leaves, corpus_metrics = materialize_with_metrics(
        leaf_counts, "leaves", tokens=F.expr("coalesce(sum(tokens), 0)")
    )
    total_budget = (
        int(corpus_metrics["tokens"] * config.share)
        if config.tokens is None
        else config.tokens
    )
    weights = [
        level.weight_of(F.col("leaf")[depth])
        for depth, level in enumerate(config.levels)
    ]
    capacity = F.when(
        F.array_min(F.array(*weights)) > 0, F.col("tokens") * config.max_epochs
    )

    budgets = None
    for depth, weight in enumerate(weights):
        node_columns = {
            "parent": F.slice("leaf", 1, depth),
            "node": F.slice("leaf", 1, depth + 1),
            "weight": weight,
        }
        nodes = (
            leaves.withColumns(node_columns)
            .groupBy(*node_columns)
            .agg(F.sum(capacity).alias("capacity"))
            .filter("capacity > 0")
        )
        if budgets is None:
            budgets = _split_parent_budget(
                nodes.withColumn("available", F.lit(total_budget))
            )
        else:
            budgets = _split_parent_budget(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )
    return materialize(
        leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
            {"budget": 0}
        ),
        "budgets",
    )


def _split_parent_budget(nodes: DataFrame) -> DataFrame:
    """Allocate each ``node`` a ``budget`` from its parent's ``available`` tokens by weighted water-filling.

    Nodes are ordered by capacity-to-weight ratio. A node is capped at its capacity if it cannot fill its share of the
    budget left by the preceding nodes. The others split the remainder, rounded so that the budgets add up exactly.
    """
    ordered_window = "PARTITION BY parent ORDER BY capacity / weight, node"
    over_parent = "OVER (PARTITION BY parent)"
    remaining_budget = f"available - sum(capacity) OVER ({ordered_window}) + capacity"
    remaining_weight = (
        f"sum(weight) {over_parent} - sum(weight) OVER ({ordered_window}) + weight"
    )
    flagged_nodes = nodes.selectExpr(
        "*",
        f"capacity * ({remaining_weight}) <= ({remaining_budget}) * weight AS is_short",
    )
    cumulative_weights = flagged_nodes.selectExpr(
        "*",
        f"available - sum(if(is_short, capacity, 0)) {over_parent} AS remainder",
        f"sum(if(is_short, 0, weight)) OVER ({ordered_window}) AS claimed",
    )
    cumulative_budgets = cumulative_weights.selectExpr(
        "*",
        f"floor(remainder * try_divide(claimed, max(claimed) {over_parent})) AS given",
    )
    node_budget = f"given - lag(given, 1, 0) OVER ({ordered_window})"
    return cumulative_budgets.selectExpr(
        "node", f"if(is_short, capacity, least(capacity, {node_budget})) AS budget"
    )


def _sampling_rank(config: MixtureConfig) -> Column:
    """Return a document's seeded sort key for the partial epoch that follows its leaf's ``full_epochs``."""
    rank = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed).cast("long"), "full_epochs", "row_key"), 2
    )
    return F.struct(rank.alias("rank"), "row_key")


def _partial_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the sort key of the last sampled document (``last_turn``) for each leaf with a partial epoch."""
    ranked_rows = join_lookups(
        token_counts, Lookup(budgets.filter("rest > 0"), "leaf")
    ).withColumn("turn", _sampling_rank(config))
    binned_rows = ranked_rows.selectExpr(
        "turn",
        "tokens",
        "rest",
        "struct(leaf, turn.rank div bin_width AS number) AS bin",
    )
    histogram = binned_rows.groupBy("bin", "rest").agg(F.expr("sum(tokens) AS tokens"))
    cutoff_bins = materialize(
        _find_cutoff_rows(histogram, "bin.number").select("bin", "rest"), "last-bins"
    )
    cutoff_rows = _find_cutoff_rows(
        join_lookups(binned_rows.drop("rest"), Lookup(cutoff_bins, "bin")), "turn"
    )
    return cutoff_rows.selectExpr("bin.leaf", "turn AS last_turn")


def _find_cutoff_rows(rows: DataFrame, order_by: str) -> DataFrame:
    """Return the row in each leaf where the cumulative token count reaches ``rest``.

    In the result, ``rest`` is the budget remaining just before that row.
    """
    remaining_budget = F.expr(
        f"rest - sum(tokens) OVER (PARTITION BY bin.leaf ORDER BY {order_by}) + tokens"
    )
    return rows.withColumn("rest", remaining_budget).filter("rest BETWEEN 1 AND tokens")
