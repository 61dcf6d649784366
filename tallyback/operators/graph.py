"""Graph algorithms that find forest roots and connected components in a logarithmic number of iterations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyback.operators.joins import lookup_join
from tallyback.workspace import materialize, release_materialized


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, one per node, to ``(node, root, depth)`` by pointer jumping.

    A root has no row, a null parent or itself as parent. Nodes in or leading into a cycle get a
    null root and depth. Each iteration doubles the length of every unresolved path.
    """
    paths = materialize(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS reached",
            "bigint(coalesce(parent, node) != node) AS depth",
            "coalesce(parent, node) = node AS ended",
        )
    )
    # Each iteration resolves at least the shortest acyclic path, so an unchanged count means only cycles remain.
    previous_count, unresolved_count = math.inf, None
    while unresolved_count not in (0, previous_count):
        previous_paths = paths
        next_hops = paths.toDF("reached", "next", "next_depth", "next_ended")
        paths = materialize(
            lookup_join(paths.filter("NOT ended"), next_hops, ["reached"])
            .selectExpr(
                "node",
                "coalesce(next, reached) AS reached",
                "depth + coalesce(next_depth, 0) AS depth",
                "coalesce(next_ended, true) AS ended",
            )
            .unionByName(paths.filter("ended"))
        )
        release_materialized(previous_paths)
        previous_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.selectExpr(
        "node", "if(ended, reached, NULL) AS root", "if(ended, depth, NULL) AS depth"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the nodes of undirected ``(a, b)`` edges, ignoring self-loops.

    A component's ID is its minimum node. Each iteration links every node to the minimum of itself and
    its neighbours, then contracts the resulting trees to their roots. This at least halves the graph
    every two iterations.
    """
    edges = materialize(edges.filter("a != b").select("a", "b").distinct())
    components = None
    while True:
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        parents = neighbours.groupBy("node").agg(
            expr("least(node, min(other)) AS parent")
        )
        roots = find_roots(parents).select("node", "root")
        if components is None:
            components = roots.withColumnRenamed("root", "component")
        else:
            components = materialize(_replace_with_root(components, "component", roots))
        contracted_edges = _replace_with_root(
            _replace_with_root(edges, "a", roots), "b", roots
        )
        previous_edges = edges
        edges = materialize(contracted_edges.filter("a != b").distinct())
        release_materialized(previous_edges)
        if edges.isEmpty():
            return components


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots.withColumnRenamed("node", column), [column])
    return joined_df.withColumn(column, coalesce("root", column)).select(*df.columns)
