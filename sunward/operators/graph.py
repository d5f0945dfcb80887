"""Traversal algorithms for a directed graph, given as a DataFrame of edges (src, dst) with non-null endpoints.

Each algorithm checkpoints its state to shared storage after every pass, which truncates the lineage and
limits recomputation after an executor loss to one pass. Traversal depth is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from sunward.operators.joins import expanding_join, skew_join
from sunward.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_aggregates,
    compute_aggregates,
)

_STEPS_PER_PASS = 4


def add_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges plus a self-loop for each node, flagged by the `stay` column.

    Self-loops carry each node's state forward, so a step reads the previous state only once and
    several steps can share a query plan.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("src")).distinct()
    self_loops = nodes.select("src", col("src").alias("dst"), lit(True).alias("stay"))
    return edges.withColumn("stay", lit(False)).unionByName(
        self_loops, allowMissingColumns=True
    )


def _propagate_state(
    edges: DataFrame,
    state: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Send the state of `active` nodes along their edges and aggregate the messages until no node is active."""
    edges_with_loops = materialize(add_self_loops(materialize(edges)))
    join_condition = (col("node") == col("src")) & (col("stay") | col("active"))
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = aggregate_messages(state.join(edges_with_loops, join_condition))
        state = checkpointer.store(state)
        if not compute_aggregates(state, active=count_if("active"))["active"]:
            return state.drop("active")


def fewest_hops(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Run a breadth-first search and return (node, hops, n_paths) for reachable nodes, excluding start nodes.

    `edges` and `starts` must not contain duplicates. `n_paths` is the number of shortest paths.
    """
    is_self_loop = col("stay")
    previous_hops = F.max(when(is_self_loop, col("hops")))
    aggregates = [
        coalesce(previous_hops, F.min("hops") + 1).alias("hops"),
        coalesce(F.max(when(is_self_loop, col("n_paths"))), F.sum("n_paths")).alias(
            "n_paths"
        ),
        previous_hops.isNull().alias("active"),
    ]
    initial_state = starts.toDF("node").withColumns(
        {"hops": lit(0), "n_paths": lit(1).cast("bigint"), "active": lit(True)}
    )
    reached = _propagate_state(
        edges.select("src", "dst"),
        initial_state,
        lambda messages: messages.groupBy(col("dst").alias("node")).agg(*aggregates),
    )
    return reached.where(col("hops") > 0)


def cheapest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return (node, total, path) for the minimum-cost path from any start node. Edge `cost` must be positive.

    `path` lists the nodes in order, beginning with the start node. Start nodes have no row in the result.
    """
    is_self_loop = col("stay")
    # Ties on total resolve to the node's existing, inactive state, which guarantees termination.
    candidate = struct(
        when(is_self_loop, col("total"))
        .otherwise(col("total") + col("cost"))
        .alias("total"),
        (~is_self_loop).alias("active"),
        when(is_self_loop, col("path"))
        .otherwise(array_append("path", col("dst")))
        .alias("path"),
    )

    def keep_cheapest(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(col("dst").alias("node"))
            .agg(F.min(candidate).alias("best"))
            .select("node", "best.*")
        )

    initial_state = starts.toDF("node").withColumns(
        {"total": lit(0.0), "active": lit(True), "path": array("node")}
    )
    return _propagate_state(
        edges.select("src", "dst", "cost"), initial_state, keep_cheapest
    ).where(size("path") > 1)


def find_earliest_arrivals(
    trips: DataFrame, starts: DataFrame, start_time: Column, min_transfer_time: Column
) -> DataFrame:
    """Return the earliest arrivals (node, time, path) over trips (id, src, dst, leaves, arrives).

    Journeys depart at or after `start_time`, and each transfer takes at least `min_transfer_time`.
    `path` holds the trip ids of the journey that arrives at `time` with the fewest trips: each step
    allows one more trip, and a node's path is replaced only when its arrival time improves.
    """
    is_self_loop = col("stay")
    candidate = struct(
        when(is_self_loop, col("time")).otherwise(col("arrives")).alias("time"),
        (~is_self_loop).alias("active"),
        when(is_self_loop, col("path"))
        .otherwise(array_append("path", col("id")))
        .alias("path"),
    )

    def keep_earliest(messages: DataFrame) -> DataFrame:
        feasible = messages.where(
            is_self_loop | (col("leaves") >= col("time") + min_transfer_time)
        )
        return (
            feasible.groupBy(col("dst").alias("node"))
            .agg(F.min(candidate).alias("best"))
            .select("node", "best.*")
        )

    empty_path = array().cast(f"array<{dict(trips.dtypes)['id']}>")
    initial_state = starts.toDF("node").withColumns(
        {
            "time": start_time - min_transfer_time,
            "active": lit(True),
            "path": empty_path,
        }
    )
    reached = _propagate_state(
        trips.select("id", "src", "dst", "leaves", "arrives"),
        initial_state,
        keep_earliest,
    )
    return reached.where(size("path") > 0)


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return the transitive closure as (src, dst, hops) with shortest path lengths, excluding self-pairs.

    Each pass doubles the search depth: any longer shortest path consists of a prefix of exactly
    the current depth followed by an already known path.
    """
    has_distinct_endpoints = col("src") != col("dst")
    direct_pairs = (
        edges.where(has_distinct_endpoints)
        .select("src", "dst")
        .distinct()
        .withColumn("hops", lit(1))
    )
    new_pairs, stats = materialize_with_aggregates(direct_pairs, longest=F.max("hops"))
    all_pairs, depth = new_pairs, 1
    while stats["longest"] == depth:
        prefixes = new_pairs.where(col("hops") == depth).select(
            "src", col("dst").alias("via")
        )
        extended_pairs = (
            expanding_join(
                prefixes,
                all_pairs.withColumnRenamed("src", "via"),
                "via",
                spread_by="src",
            )
            .where(has_distinct_endpoints)
            .groupBy("src", "dst")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(all_pairs, ["src", "dst"], "left_anti")
        )
        new_pairs, stats = materialize_with_aggregates(
            extended_pairs, longest=F.max("hops")
        )
        all_pairs = all_pairs.unionByName(new_pairs)
        depth = 2 * depth
    return all_pairs


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component), labelling each weakly connected component with its smallest node.

    The smallest node of each component has no row, so isolated nodes are omitted too. This alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count and halve the length of a chain in every pass.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("lowest")

    def add_min_neighbour(df: DataFrame, adjacency: DataFrame) -> DataFrame:
        min_neighbours_df = adjacency.groupBy("node").agg(
            F.min("other").alias("lowest")
        )
        return skew_join(df, min_neighbours_df, "node", "left").withColumn(
            "lowest", coalesce(min_neighbour, node)
        )

    # Edges are always oriented from the larger `node` to the smaller `other`.
    oriented_edges = edges.select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("other")
    )
    checkpointer = IterationCheckpointer()
    current_edges = checkpointer.store(
        oriented_edges.where(node != neighbour).distinct()
    )
    while True:
        large_star = add_min_neighbour(
            current_edges.select(neighbour.alias("node"), node.alias("other")),
            adjacency=current_edges,
        ).select(
            neighbour.alias("node"),
            min_neighbour.alias("other"),
            (min_neighbour != node).alias("moved"),
        )
        small_star = add_min_neighbour(large_star, adjacency=large_star).select(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("other"),
            (col("moved") | (neighbour != min_neighbour)).alias("moved"),
        )
        current_edges = checkpointer.store(
            small_star.groupBy("node", "other").agg(F.max("moved").alias("moved"))
        )
        if not compute_aggregates(current_edges, moved=count_if("moved"))["moved"]:
            return current_edges.select("node", neighbour.alias("component"))
