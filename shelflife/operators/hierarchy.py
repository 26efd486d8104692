"""Traversals of ``node``/``parent`` hierarchies that may have dangling references or cycles.

Both traversals use pointer jumping, doubling the stride in each iteration, so a chain of a million
nodes takes about twenty iterations. Each keeps one row per node and rewrites only the active nodes.
Neither collects a tree onto one machine or pairs a node with all of its ancestors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_sum,
    when,
)

from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import lookup_join, matched, unmatched
from shelflife.session import materialize


def find_root_ancestors(nodes_df: DataFrame) -> DataFrame:
    """Find each node's highest existing ancestor (``top``) and the distance to it (``depth``).

    ``status`` is ``rooted`` if that ancestor has no parent, ``broken`` if its parent does not
    exist, and ``cyclic``, with null ``top`` and ``depth``, if the path leads into a cycle.
    """
    state_df = nodes_df.select(
        "node",
        col("parent").alias("next"),
        col("node").alias("top"),
        lit(0).cast("bigint").alias("depth"),
        when(col("parent").isNull(), "rooted").alias("status"),
    )
    resolved_dfs: list[DataFrame] = []
    active_count = None
    while True:
        resolved_dfs.append(state_df.filter(col("status").isNotNull()))
        active_df = state_df.filter(col("status").isNull())
        previous_count = active_count
        active_count = active_df.count()
        # Each iteration resolves the shallowest active node of every finite chain, so an unchanged
        # count means that all remaining nodes lead into cycles.
        if active_count in (0, previous_count):
            break
        state_df = materialize(
            _jump_pointers(active_df, union_all([*resolved_dfs, active_df]))
        )
    cyclic_df = active_df.select("node", lit("cyclic").alias("status"))
    return union_all([*resolved_dfs, cyclic_df]).select(
        "node", "status", "top", "depth"
    )


def _jump_pointers(active_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Extend each active node's path by the path already traversed by its ``next`` node."""
    next_state_df = all_nodes_df.select(
        col("node").alias("next"),
        struct("next", "top", "depth", "status").alias("ahead"),
    )
    is_dangling = col("ahead").isNull()
    return lookup_join(active_df, next_state_df, "next").select(
        "node",
        "ahead.next",
        coalesce("ahead.top", "top").alias("top"),
        (col("depth") + coalesce(col("ahead.depth") + 1, lit(0))).alias("depth"),
        when(is_dangling, "broken").otherwise(col("ahead.status")).alias("status"),
    )


def compute_subtree_totals(nodes_df: DataFrame) -> DataFrame:
    """Aggregate each node's subtree, including the node itself. ``marked`` is a boolean column.

    ``size`` is the node count, ``marks`` the marked node count, ``nearest_mark`` the distance down
    to the closest marked node, and ``height`` the distance to the deepest node. For a node on a
    cycle, the subtree is its whole connected component, counting each node once, and ``height`` is
    null.
    """
    state_df = nodes_df.select(
        "node",
        col("parent").alias("target"),
        lit(True).alias("exists"),
        col("node").alias("lowest"),
        lit(1).cast("bigint").alias("size"),
        col("marked").cast("bigint").alias("marks"),
        when(col("marked"), 0).cast("bigint").alias("nearest_mark"),
        lit(0).cast("bigint").alias("height"),
    )
    inactive_dfs: list[DataFrame] = []
    stride, target_count = 1, None
    while True:
        inactive_dfs.append(state_df.filter(col("target").isNull()))
        active_df = state_df.filter(col("target").isNotNull())
        previous_count = target_count
        target_count = collect_scalar(active_df, count_distinct("target"))
        # Once the set of targets stops shrinking, it contains exactly the nodes on cycles.
        if target_count == 0 or (
            target_count == previous_count
            and 2 * _estimate_max_cycle_length(active_df) < stride
        ):
            break
        state_df = materialize(_propagate_to_ancestors(active_df, stride))
        stride *= 2
    totals_df = _merge_partial_totals(union_all([*inactive_dfs, active_df])).filter(
        "exists"
    )
    if target_count:
        cycle_nodes_df = active_df.select(col("target").alias("node"))
        totals_df = union_all(
            [
                unmatched(totals_df, cycle_nodes_df),
                _compute_cycle_totals(nodes_df, active_df),
            ]
        )
    return totals_df.select("node", "size", "marks", "nearest_mark", "height")


def _merge_partial_totals(partial_totals_df: DataFrame) -> DataFrame:
    # Sums on a cycle keep doubling and are discarded, so their overflow must not fail the job.
    return partial_totals_df.groupBy("node").agg(
        F.max("target").alias("target"),
        F.max("exists").alias("exists"),
        F.min("lowest").alias("lowest"),
        try_sum("size").alias("size"),
        try_sum("marks").alias("marks"),
        F.min("nearest_mark").alias("nearest_mark"),
        F.max("height").alias("height"),
    )


def _propagate_to_ancestors(active_df: DataFrame, stride: int) -> DataFrame:
    """Add each node's totals to its ancestor ``stride`` levels up, and double its jump distance."""
    next_targets_df = active_df.select(
        col("node").alias("target"), col("target").alias("onward")
    )
    retargeted_df = (
        lookup_join(active_df, next_targets_df, "target")
        .drop("target")
        .withColumnRenamed("onward", "target")
    )
    contributions_df = active_df.select(
        col("target").alias("node"),
        "lowest",
        "size",
        "marks",
        (col("nearest_mark") + stride).alias("nearest_mark"),
        (col("height") + stride).alias("height"),
    )
    return _merge_partial_totals(union_all([retargeted_df, contributions_df]))


def _filter_cycle_nodes(active_df: DataFrame) -> DataFrame:
    return matched(active_df, active_df.select(col("target").alias("node")))


def _estimate_max_cycle_length(active_df: DataFrame) -> int:
    """Return the size of the largest group of cycle nodes with the same ``lowest`` id.

    A component's lowest id reaches its cycle within half a stride and propagates along it for the
    other half. A result below half a stride therefore means every cycle has been fully traversed.
    """
    return collect_scalar(
        _filter_cycle_nodes(active_df).groupBy("lowest").count(), F.max("count")
    )


def _compute_cycle_totals(nodes_df: DataFrame, active_df: DataFrame) -> DataFrame:
    """Recompute the totals of cycle nodes, using ``lowest`` as the connected component id."""
    cycle_nodes_df = _filter_cycle_nodes(active_df)
    members_df = active_df.select("node", "target").join(
        nodes_df.select("node", "marked"), "node"
    )
    component_totals_df = (
        lookup_join(
            members_df,
            cycle_nodes_df.select(col("node").alias("target"), "lowest"),
            "target",
        )
        .groupBy("lowest")
        .agg(count("*").alias("size"), count_if("marked").alias("marks"))
    )
    return lookup_join(
        cycle_nodes_df.select("node", "lowest", "nearest_mark"),
        component_totals_df,
        "lowest",
    )
