"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in the longest path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longstop.operators.joins import salted_join
from longstop.sources.storage import Checkpoints


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a two-column edge list. The root is the component's minimum.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A node's neighbours are only ever aggregated to their minimum, so no
    task holds a whole component or all the edges of a high-degree node.
    """
    checkpoints = Checkpoints(edge_list.sparkSession, "components")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = checkpoints.save(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.save(_small_star(checkpoints.save(_large_star(edges))))
    return edges.toDF("node", "root")


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, next)`` edges, at most one per node, to the end of each chain. Return ``(node, end, in_loop)``.

    A chain ends at a node with no outgoing edge or with a self-loop. If it enters a longer cycle, its
    end is the cycle's minimum node.

    Uses pointer jumping, doubling the stride on each iteration. Each node tracks the node one stride
    ``ahead`` and the minimum node along the way (``least``). Its ``end`` is the minimum of the second
    stride. Once no end changes in an iteration, each one recurs indefinitely and so is a cycle's minimum.
    """
    terminals = (
        edges.select(F.col("next").alias("node"))
        .distinct()
        .join(edges, "node", "left_anti")
    )
    successors = edges.unionByName(terminals.withColumn("next", F.col("node")))
    node_info = F.struct("node", (F.col("next") != F.col("node")).alias("moves_on"))
    checkpoints = Checkpoints(edges.sparkSession, "links")
    state = checkpoints.save(
        successors.select(
            "node", F.col("next").alias("ahead"), node_info.alias("least")
        )
    )
    state = state.withColumn("end", F.lit(None))
    while True:
        jump_targets = state.select(
            F.col("node").alias("ahead"),
            F.col("ahead").alias("beyond"),
            F.col("least").alias("further"),
        )
        next_state = state.join(jump_targets, "ahead").select(
            "node",
            F.col("beyond").alias("ahead"),
            F.least("least", "further").alias("least"),
            F.col("further").alias("end"),
            F.col("further").eqNullSafe(F.col("end")).alias("settled"),
        )
        state, metrics = checkpoints.save_and_measure(
            next_state, unsettled=F.count(F.when(~F.col("settled"), 1))
        )
        if not metrics["unsettled"]:
            return state.select(
                "node",
                F.col("end.node").alias("end"),
                F.col("end.moves_on").alias("in_loop"),
            )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        salted_join(edges, min_neighbours, ["low"], "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        salted_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
