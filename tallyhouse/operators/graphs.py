"""Transitive closure algorithms using iterative joins. The iteration count grows with the logarithm of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from tallyhouse.functions.money import sum_columns
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair of nodes connected by directed (`source`, `target`) edges, with the shortest `distance`.

    Each iteration doubles the search depth: a longer shortest path is a path of exactly the current depth
    followed by a known path. Cycles add no shorter paths, so the search also terminates on cyclic graphs.
    """
    paths = materialize(
        edges.select("source", "target")
        .dropna()
        .distinct()
        .withColumn("distance", lit(1))
    )
    depth = 1
    while not (frontier := paths.filter(col("distance") == depth)).isEmpty():
        extended_paths = (
            frontier.selectExpr("source", "target AS via")
            .join(paths.withColumnRenamed("source", "via"), "via")
            .select("source", "target", (col("distance") + depth).alias("distance"))
        )
        candidate_paths = paths.unionByName(extended_paths)
        paths = materialize(
            candidate_paths.groupBy("source", "target").agg(
                F.min("distance").alias("distance")
            )
        )
        depth *= 2
    return paths


def roll_up_hierarchy(edges: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum `amounts` over each `node` and its descendants, given child-to-parent (`source`, `target`) edges.

    Nodes with a unique path to the root are rolled up by pointer jumping, so a deep tree costs one row per node
    per iteration. Only amounts at or below a multi-parent node or a cycle need explicit paths to avoid double counting.
    """
    measures = [column for column in amounts.columns if column != "node"]
    edges = edges.select("source", "target").dropna()

    def propagate(df: DataFrame, hops: DataFrame) -> DataFrame:
        joined = df.join(hops.selectExpr("source AS node", "target"), "node")
        return joined.drop("node").withColumnRenamed("target", "node")

    def sum_by_node(*dfs: DataFrame) -> DataFrame:
        return union_all(dfs).groupBy("node").agg(*sum_columns(*measures))

    # Give multi-parent nodes a self-loop so that, as with cycles, jumps from their descendants never reach a root.
    parent_or_self = expr("if(min(target) = max(target), min(target), source)").alias(
        "target"
    )
    jump_tables = [materialize(edges.groupBy("source").agg(parent_or_self))]
    jump_counts = [None, jump_tables[0].count()]
    while jump_counts[-1] not in (0, jump_counts[-2]):
        doubled_jumps = propagate(
            jump_tables[-1].toDF("source", "node"), jump_tables[-1]
        )
        jump_tables.append(
            materialize(doubled_jumps.selectExpr("source", "node AS target"))
        )
        jump_counts.append(jump_tables[-1].count())

    non_tree_nodes = jump_tables.pop().selectExpr("source AS node")
    tree_totals = amounts.join(non_tree_nodes, "node", "left_anti")
    non_tree_ancestors = non_tree_nodes.union(propagate(non_tree_nodes, edges))
    for jump_table in jump_tables:
        tree_totals = materialize(
            sum_by_node(tree_totals, propagate(tree_totals, jump_table))
        )
        non_tree_ancestors = materialize(
            non_tree_ancestors.union(
                propagate(non_tree_ancestors, jump_table)
            ).distinct()
        )
    paths = shortest_paths(
        edges.join(non_tree_ancestors.toDF("source"), "source", "left_semi")
    ).filter("source <> target")
    non_tree_amounts = amounts.join(non_tree_nodes, "node", "left_semi")
    return sum_by_node(
        tree_totals, non_tree_amounts, propagate(non_tree_amounts, paths)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` with the minimum id in its `component`, given undirected edges as two id columns.

    The minimum node of each component is omitted. This is the alternating star algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and
    a node's neighbours are only aggregated and joined, never collected into a list.
    """
    oriented_edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    edges = materialize(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_aggregate(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = join_aggregate(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    not_converged = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
