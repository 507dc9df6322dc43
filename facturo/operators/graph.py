"""Connected components by hooking and shortcutting labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.sources.tables import reliable_copy


def components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as pairs ``a``, ``b``.

    Returns ``node`` and ``component`` (the smallest node of the component) for
    every node of an edge; edges with a null end are ignored. Each round hooks
    every component to its smallest neighbour, follows those hooks to their roots
    by doubling, and keeps only the edges that still join two components. A chain
    of any length is shortened by half or more with every step, so the number of
    steps grows with the logarithm of the longest chain.
    """
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node"))
    open_edges = reliable_copy(both.where(F.col("a") != F.col("b")).distinct())
    while not open_edges.isEmpty():
        hooks = open_edges.groupBy("a").agg(F.min("b").alias("b"))
        roots = _roots(hooks.select(F.col("a").alias("old"), F.least("a", "b").alias("new")))
        labels = reliable_copy(_relabelled(labels, "component", roots))
        open_edges = reliable_copy(
            _relabelled(_relabelled(open_edges, "a", roots), "b", roots).where(F.col("a") != F.col("b")).distinct()
        )
    return labels


def _relabelled(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the values of ``column`` that ``roots`` renames from ``old`` to ``new``."""
    renamed = df.join(roots.withColumnRenamed("old", column), column, "left")
    return renamed.withColumn(column, F.coalesce("new", column)).drop("new").select(*df.columns)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow each ``old`` → ``new`` hook to the end, doubling the distance with every pass.

    Hooks lead to smaller values only, so there are no cycles.
    """
    parents = reliable_copy(parents)
    while True:
        further = parents.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moved = parents.join(further, "new", "left").select(
            "old", F.coalesce("next", "new").alias("new"), (F.col("next") < F.col("new")).alias("moved")
        )
        moved = reliable_copy(moved)
        parents = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph where nodes sharing a token are linked.

    ``links`` has columns ``node`` and ``token``: two nodes are linked when they
    carry the same token, and components follow links to any depth. Each node is
    linked to the smallest node of its token, never to all others, so a token
    shared by millions of nodes costs one edge for each.

    Returns ``node``, ``component`` (smallest node of its component) for every
    node that appears in ``links`` with a token.
    """
    links = links.select("node", "token").where(F.col("node").isNotNull() & F.col("token").isNotNull()).distinct()
    smallest = links.groupBy("token").agg(F.min("node").alias("b"))
    return components(links.join(smallest, "token").select(F.col("node").alias("a"), "b"))
