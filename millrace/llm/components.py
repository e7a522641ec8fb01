"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import GROUP_SIZE_COLUMN, group_size_agg, salted_join
from millrace.workspace import materialize

# Ranking by node ID collapses a star centred on its smallest node in one pass. Each later pass uses
# a new random order, which shrinks a path by a constant factor regardless of its node IDs.
_PASSES_IN_NODE_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge ``(a, b)`` to another node.

    ``component`` is a representative node. Each pass merges every node into the lowest-ranked of
    itself and its neighbours, so the number of passes is logarithmic. The remaining edges are
    materialised to shared storage, so losing an executor recomputes at most part of one pass.
    """
    parents_by_pass = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        parents_by_pass.append(
            materialize(_select_parents(edges, len(parents_by_pass)))
        )
        edges = _materialize_edges(_contract_edges(edges, parents_by_pass[-1]))
    if not parents_by_pass:
        return edges.toDF("node", "component")
    components = parents_by_pass.pop().select(
        "node", F.col("parent").alias("component")
    )
    for parents in reversed(parents_by_pass):
        assignments = parents.select("node", F.col("parent").alias("component"))
        components = relabel_components(assignments, components)
    return materialize(components)


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component table, leaving unmatched values unchanged."""
    lookup = components.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined = df.join(lookup, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).select(
        df.columns
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.filter("a != b").distinct())


def _select_parents(edges: DataFrame, pass_id: int) -> DataFrame:
    def rank(node: str) -> Column:
        return (
            F.col(node)
            if pass_id < _PASSES_IN_NODE_ORDER
            else F.xxhash64(node, F.lit(pass_id))
        )

    min_endpoint = F.when(rank("a") <= rank("b"), F.col("a")).otherwise(F.col("b"))
    nodes = edges.select(
        min_endpoint.alias("first"), F.explode(F.array("a", "b")).alias("node")
    )
    return nodes.groupBy("node").agg(
        F.min_by("first", rank("first")).alias("parent"), group_size_agg()
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for end, other in (("a", "b"), ("b", "a")):
        lookup = parents.select(F.col("node").alias(end), "parent", GROUP_SIZE_COLUMN)
        edges = salted_join(edges, lookup, [end], [other]).select(
            F.col("parent").alias(end), other
        )
    return edges
