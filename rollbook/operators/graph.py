"""Root resolution and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.lookup import Lookup, join_lookups
from rollbook.operators.rows import union_all
from rollbook.sources.scratch import materialize, materialize_with_metrics


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root along directed ``edges`` (``node``, ``target``; one outgoing edge per node).

    Returns ``node``, its ``root`` and the number of ``hops``. The last two are null if the path reaches a cycle.
    Uses pointer jumping: each iteration extends every unresolved path with its target's path, doubling its length.
    """
    pending_paths = materialize(edges, "links").selectExpr(
        "node", "target", "1L AS hops", "false AS ended"
    )
    resolved_paths: list[DataFrame] = []
    while True:
        next_paths = union_all([pending_paths, *resolved_paths]).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended_paths = join_lookups(
            pending_paths, Lookup(next_paths, "target", "left")
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths, metrics = materialize_with_metrics(
            extended_paths, "paths", total=F.count("*"), ended=F.count_if("ended")
        )
        # The shortest pending acyclic path always resolves, so if none did, all remaining paths lead to cycles.
        if metrics["ended"] in (0, metrics["total"]):
            return union_all([paths, *resolved_paths]).selectExpr(
                "node",
                "if(ended, target, NULL) AS root",
                "if(ended, hops, NULL) AS hops",
            )
        resolved_paths.append(paths.filter("ended"))
        pending_paths = paths.filter("NOT ended")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected ``edges`` (``one``, ``other``) to its component's smallest node, ``root``.

    Root nodes have no row of their own. Each iteration links every node to its smallest neighbour, if smaller than
    itself, and contracts the resulting trees to their roots. This at least halves a component every two iterations.
    """
    contractions: list[DataFrame] = []
    while True:
        canonical_edges = edges.filter("one <> other").selectExpr(
            "greatest(one, other) AS one", "least(one, other) AS other"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), "edges", total=F.count("*")
        )
        if not metrics["total"]:
            break
        parent_edges = edges.groupBy("one").agg(F.min("other")).toDF("node", "target")
        contractions.append(resolve_roots(parent_edges).drop("hops"))
        edges = _replace_with_roots(edges, contractions[-1], "one", "other")

    roots = contractions.pop() if contractions else edges.toDF("node", "root")
    for contraction in reversed(contractions):
        roots = materialize(
            _replace_with_roots(contraction, roots, "root"), "roots"
        ).unionByName(roots)
    return roots


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots, leaving unmatched nodes unchanged."""
    joined = join_lookups(
        df, *(Lookup(roots.toDF(name, f"new_{name}"), name, "left") for name in columns)
    )
    return joined.selectExpr(
        *(
            f"coalesce(new_{name}, {name}) AS {name}" if name in columns else name
            for name in df.columns
        )
    )
