"""Operators for trees stored as adjacency lists (rows with a parent ID).

Both operators use pointer jumping: each iteration doubles the distance traversed from every node,
so a tree of depth ``d`` takes about ``log2(d)`` iterations. Each iteration is materialized to shared
storage to truncate the query plan and survive executor loss. Traversal stops once no additional
node reaches a root; any node still unresolved is part of a cycle or descends from one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.workspace import materialize

# A node's current ancestor pointer, which is null once traversal has passed its root.
_NEXT_ANCESTOR = "_next"


def walk_hierarchy(nodes: DataFrame, id_col: str, parent: str, name: str) -> DataFrame:
    """Add ``depth``, ``root`` and ``path`` (names joined by ``/``) to nodes reachable from a root.

    Roots have a null parent. Orphaned nodes, nodes in a cycle and all of their descendants are
    dropped.
    """

    def advance_pointers(state: DataFrame) -> DataFrame:
        ancestors = state.select(
            F.col(id_col).alias(_NEXT_ANCESTOR),
            F.struct(_NEXT_ANCESTOR, "depth", "root", "path").alias("_above"),
        )
        unresolved_df = state.filter(F.isnotnull(_NEXT_ANCESTOR)).join(
            ancestors, _NEXT_ANCESTOR
        )
        update_exprs = {
            _NEXT_ANCESTOR: F.col(f"_above.{_NEXT_ANCESTOR}"),
            "depth": F.col("_above.depth") + F.col("depth") + 1,
            "root": F.col("_above.root"),
            "path": F.concat("_above.path", F.lit("/"), "path"),
        }
        resolved_df = state.filter(F.isnull(_NEXT_ANCESTOR))
        return resolved_df.unionByName(
            unresolved_df.withColumns(update_exprs).drop("_above")
        )

    initial_exprs = {
        _NEXT_ANCESTOR: F.col(parent),
        "depth": F.lit(0),
        "root": F.col(id_col),
        "path": F.col(name),
    }
    return _traverse_to_roots(nodes.withColumns(initial_exprs), advance_pointers)


def roll_up(
    nodes: DataFrame,
    id_col: str,
    parent: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate ``measures`` over all descendants of each node reachable from a root.

    ``measures`` maps a column to ``F.sum``, ``F.min`` or ``F.max``; leaf nodes get nulls. Cost is
    proportional to nodes times iterations, and no ancestor-descendant pairs are generated.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]

    def propagate_measures(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Merge each source node's partial aggregates into the target node it points to."""
        contributions = source_df.filter(F.isnotnull(_NEXT_ANCESTOR)).select(
            F.col(_NEXT_ANCESTOR).alias(id_col), *measures
        )
        return (
            target_df.withColumn("_is_node", F.lit(True))
            .unionByName(contributions, allowMissingColumns=True)
            .groupBy(id_col)
            .agg(
                F.max(_NEXT_ANCESTOR).alias(_NEXT_ANCESTOR),
                F.max("_is_node").alias("_is_node"),
                *agg_exprs,
            )
            .filter("_is_node")
            .drop("_is_node")
        )

    def advance_pointers(state: DataFrame) -> DataFrame:
        ancestors = state.select(
            F.col(id_col).alias(_NEXT_ANCESTOR), F.col(_NEXT_ANCESTOR).alias("_beyond")
        )
        unresolved_df = state.filter(F.isnotnull(_NEXT_ANCESTOR)).join(
            ancestors, _NEXT_ANCESTOR
        )
        advanced_df = unresolved_df.select(
            id_col, F.col("_beyond").alias(_NEXT_ANCESTOR), *measures
        )
        return propagate_measures(
            state.filter(F.isnull(_NEXT_ANCESTOR)).unionByName(advanced_df), state
        )

    edges = nodes.select(id_col, F.col(parent).alias(_NEXT_ANCESTOR), *measures)
    return _traverse_to_roots(
        materialize(propagate_measures(edges.select(id_col, _NEXT_ANCESTOR), edges)),
        advance_pointers,
    )


def _traverse_to_roots(
    state: DataFrame, advance_pointers: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    previous_resolved_count = None
    while True:
        metrics = Observation()
        next_state = advance_pointers(state).observe(
            metrics,
            F.count_if(F.isnull(_NEXT_ANCESTOR)).alias("arrived"),
            F.count(_NEXT_ANCESTOR).alias("climbing"),
        )
        state = materialize(next_state)
        if (
            metrics.get["climbing"] == 0
            or metrics.get["arrived"] == previous_resolved_count
        ):
            return state.filter(F.isnull(_NEXT_ANCESTOR)).drop(_NEXT_ANCESTOR)
        previous_resolved_count = metrics.get["arrived"]
