"""Reports on foreign keys and table deletion order, based on the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, when

from shelflife.functions.measures import concat_distinct_names
from shelflife.operators.joins import flag_matches
from shelflife.operators.table_graph import (
    count_paths,
    assign_topological_levels,
    reverse_edges,
)
from shelflife.rules.dictionary import (
    DICTIONARY_TABLE,
    SOURCE_TABLES,
    get_base_tables,
    get_foreign_keys,
)
from shelflife.sources.warehouse import open_tables


def declared_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List declared foreign keys with child and parent row counts (null if none were exported)."""
    tables = open_tables(spark, folder)
    counts = tables.row_counts(SOURCE_TABLES)
    return (
        tables.table(DICTIONARY_TABLE)
        .filter(col("referenced_table_name").isNotNull())
        .join(counts.toDF("table_name", "child_rows"), "table_name", "left")
        .join(
            counts.toDF("referenced_table_name", "parent_rows"),
            "referenced_table_name",
            "left",
        )
        .select(
            "table_name",
            "column_name",
            "referenced_table_name",
            "referenced_column_name",
            "child_rows",
            "parent_rows",
        )
    )


def polymorphic_table_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List tables with ``object_id`` and ``object_type_id``, an unenforced polymorphic key."""
    column = col("column_name")
    has_polymorphic_key = bool_or(column == "object_id") & bool_or(
        column == "object_type_id"
    )
    return (
        open_tables(spark, folder)
        .table(DICTIONARY_TABLE)
        .groupBy("table_name")
        .agg(
            concat_distinct_names(when(column.endswith("_id"), column)).alias(
                "id_columns"
            ),
            count("referenced_table_name").alias("declared_keys"),
            has_polymorphic_key.alias("pair"),
        )
        .filter("pair")
        .drop("pair")
    )


def foreign_key_roots_and_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Identify tables with no outgoing foreign keys and tables that reference each other."""
    tables = open_tables(spark, folder)
    edges = get_foreign_keys(tables).distinct()
    outgoing = (
        flag_matches(edges, reverse_edges(edges), "mutual")
        .groupBy(col("child").alias("name"))
        .agg(
            count("*").alias("refers_to"),
            concat_distinct_names(when(col("mutual"), col("parent"))).alias(
                "mutual_with"
            ),
        )
    )
    incoming = edges.groupBy(col("parent").alias("name")).agg(
        count("*").alias("referred_by")
    )
    return (
        get_base_tables(tables)
        .join(outgoing, "name", "left")
        .join(incoming, "name", "left")
        .fillna(0, ["refers_to", "referred_by"])
        .select(
            col("name").alias("table_name"),
            "refers_to",
            "referred_by",
            (col("refers_to") == 0).alias("is_independent"),
            "mutual_with",
        )
    )


def foreign_key_dependency_tree(
    spark: SparkSession, folder: str, root: str = "contact", max_depth: int = 5
) -> DataFrame:
    """List the tables that depend on ``root`` through declared foreign keys, by depth."""
    return count_paths(
        get_foreign_keys(open_tables(spark, folder)), root, max_depth
    ).select(
        col("child").alias("dependent_table"),
        col("parent").alias("parent_table"),
        col("depth").alias("depth_level"),
        "paths",
    )


def deletion_order_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each table a topological deletion level, children first, and flag cycles."""
    tables = open_tables(spark, folder)
    levels = assign_topological_levels(
        get_base_tables(tables), get_foreign_keys(tables)
    )
    return levels.toDF("table_name", "delete_level", "group_name", "in_cycle")
