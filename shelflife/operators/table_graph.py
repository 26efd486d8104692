"""Analysis of the table dependency graph, given as edges of ``child`` and ``parent`` table names.

The graph has one node per table, so its size depends on the schema rather than the row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import lookup_join, matched
from shelflife.session import materialize


def reverse_edges(edges_df: DataFrame) -> DataFrame:
    """Return the edges with child and parent swapped."""
    return edges_df.select(col("parent").alias("child"), col("child").alias("parent"))


def count_paths(edges_df: DataFrame, root: str, max_depth: int) -> DataFrame:
    """For each edge and ``depth``, count the ``paths`` from ``root`` that end in that edge.

    Counts are multiplied level by level to avoid enumerating paths, which cycles make numerous.
    """
    edge_counts_df = materialize(
        edges_df.groupBy("child", "parent").agg(count("*").alias("paths"))
    )
    levels = [edge_counts_df.filter(col("parent") == root)]
    while len(levels) < max_depth:
        frontier = levels[-1].groupBy(col("child").alias("parent"))
        extended_df = edge_counts_df.join(
            frontier.agg(F.sum("paths").alias("ways")), "parent"
        )
        levels.append(
            extended_df.withColumn("paths", col("paths") * col("ways")).drop("ways")
        )
    return union_all(
        level.withColumn("depth", lit(depth)) for depth, level in enumerate(levels, 1)
    )


def _compute_path_lengths(
    edges_df: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Compute the shortest or, for a DAG, the longest path ``length`` between connected tables.

    Each iteration doubles the length covered. Any longer path has a prefix of exactly that length,
    so only those prefixes are extended. This avoids generating a path once per split point.
    """
    paths_df = materialize(edges_df.distinct().withColumn("length", lit(1)))
    covered_length = 1
    while collect_scalar(paths_df, F.max("length")) == covered_length:
        prefixes_df = paths_df.filter(col("length") == covered_length).selectExpr(
            "child", "parent AS via"
        )
        extended_df = prefixes_df.join(
            paths_df.withColumnRenamed("child", "via"), "via"
        ).select("child", "parent", (col("length") + covered_length).alias("length"))
        grouped = paths_df.unionByName(extended_df).groupBy("child", "parent")
        paths_df = materialize(grouped.agg(agg_func("length").alias("length")))
        covered_length *= 2
    return paths_df


def assign_topological_levels(tables_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each ``name`` in ``tables_df`` a ``level`` above all tables that reference it.

    Tables in a strongly connected component cannot be ordered, so they share a level and a
    ``group``, named after its smallest member. ``in_cycle`` flags these and self-referencing tables.
    """
    for endpoint in ("child", "parent"):
        edges_df = matched(edges_df, tables_df.select(col("name").alias(endpoint)))
    closure_df = _compute_path_lengths(edges_df, F.min)
    cycles_df = (
        matched(closure_df, reverse_edges(closure_df))
        .groupBy(col("child").alias("name"))
        .agg(F.min("parent").alias("leader"))
    )
    components_df = materialize(
        lookup_join(tables_df, cycles_df, "name").select(
            "name",
            coalesce("leader", "name").alias("group"),
            col("leader").isNotNull().alias("in_cycle"),
        )
    )
    component_edges_df = closure_df.filter(col("length") == 1).drop("length")
    for endpoint in ("child", "parent"):
        component_edges_df = lookup_join(
            component_edges_df,
            components_df.select(col("name").alias(endpoint), "group"),
            endpoint,
        )
        component_edges_df = component_edges_df.withColumn(endpoint, col("group")).drop(
            "group"
        )
    depths_df = (
        _compute_path_lengths(
            component_edges_df.filter(col("child") != col("parent")), F.max
        )
        .groupBy(col("parent").alias("group"))
        .agg(F.max("length").alias("below"))
    )
    level = (coalesce("below", lit(0)) + 1).alias("level")
    return lookup_join(components_df, depths_df, "group").select(
        "name", level, "group", "in_cycle"
    )
