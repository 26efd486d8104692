"""Reports on each community's unit hierarchy of sites, buildings, floors, flats and meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelflife.functions.logic import holds
from shelflife.operators.hierarchy import find_root_ancestors, compute_subtree_totals
from shelflife.operators.joins import lookup_join
from shelflife.rules.communities import is_community, get_unit_tree
from shelflife.sources.warehouse import open_tables


def unit_hierarchy_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each unit to its root ancestor, flagging dangling parent references and cycles."""
    return find_root_ancestors(get_unit_tree(open_tables(spark, folder))).select(
        col("node").alias("logical_unit_id"),
        "status",
        col("top").alias("top_unit_id"),
        col("depth").cast("int"),
    )


def legal_hold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report legal holds at any depth of each community's unit hierarchy.

    The community rule checks only the root unit; ``hidden_hold`` flags the holds it would miss.
    """
    tables = open_tables(spark, folder)
    communities = tables.table("contact").filter(is_community())
    root_units = communities.select("contact_id", col("object_id").alias("node"))
    return lookup_join(
        root_units, compute_subtree_totals(get_unit_tree(tables)), "node"
    ).select(
        "contact_id",
        coalesce("size", lit(0)).alias("units"),
        coalesce("marks", lit(0)).alias("held_units"),
        col("nearest_mark").cast("int").alias("nearest_hold_depth"),
        holds(col("nearest_mark") > 0).alias("hidden_hold"),
    )
