"""Referential integrity reports on existing orphaned rows and those a purge would create."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from shelflife.functions.logic import translate
from shelflife.functions.measures import total, sum_if
from shelflife.operators.frames import aggregate_to_rows, union_all
from shelflife.operators.joins import hide_partitioning
from shelflife.operators.links import (
    PARENT_KEY,
    ROW_KEY,
    ForeignKey,
    rename_to_parent_key,
    closure,
    find_owned_rows,
    collect_references,
)
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.cascades import (
    ALL_REFERENCES,
    EMAIL_CONTENT_KINDS,
    INACTIVE_ACCOUNT,
    Cascade,
)
from shelflife.rules.communities import is_retired
from shelflife.session import materialize
from shelflife.sources.schemas import OWNER_TABLES, SIDE_RECORD, group_by_physical_table
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import open_tables

DIRECT_REFERENCES = (
    ForeignKey(("sm_usage",), "reading_id", "reading"),
    ForeignKey(("reading",), "logical_unit_id", "community_logical_unit"),
    ForeignKey(
        ("community_logical_unit",), "logical_unit_parent_id", "community_logical_unit"
    ),
    ForeignKey(
        ("tenant", "subscription", "bank", "contact_batch"), "contact_id", "contact"
    ),
    ForeignKey(("invoice_detail", "sm_bill"), "invoice_id", "invoice"),
    ForeignKey(("sm_bill",), "tenant_id", "tenant"),
    ForeignKey(("subscription_invoice_detail",), "invoice_detail_id", "invoice_detail"),
    ForeignKey(EMAIL_CONTENT_KINDS, "parent_id", "email"),
    ForeignKey(("contact_batch", "batch_detail"), "parent_id", "batch"),
    ForeignKey(("invoice",), "parent_id", "journal_entry"),
)

_EDGE_COLUMNS = ["child_table", "link_column", "parent_table"]


def _link_aggregates(child_count: Column) -> dict[str, Column]:
    """Build the aggregates that count null, linked and orphaned references.

    Input rows hold a ``parent_id``, its ``child_count``, and a ``found`` flag that is null when
    the parent is missing.
    """
    is_null_key = col("parent_id").isNull()
    is_linked = col("found").isNotNull()
    return {
        "child_rows": total(child_count),
        "null_links": sum_if(is_null_key, child_count),
        "linked_rows": sum_if(is_linked, child_count),
        "orphaned_rows": sum_if(~is_null_key & ~is_linked, child_count),
        "missing_parents": count_if(~is_null_key & ~is_linked & (child_count > 0)),
    }


def _get_existing_parent_ids(tables: Tables, *parent_tables: str) -> DataFrame:
    return rename_to_parent_key(tables.row_ids(parent_tables)).withColumn(
        "found", lit(True)
    )


def reference_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the linked, null-key and orphaned child rows for each direct foreign key.

    Child rows are pre-aggregated per parent id, then share a single join on that id. All parent
    tables that involve ``side_record`` are audited together, so it is scanned once for foreign
    keys and once for ids.
    """
    tables = open_tables(spark, folder)

    def audit_parents(parent_tables: list[str]) -> DataFrame:
        foreign_keys = [fk for fk in DIRECT_REFERENCES if fk.parent in parent_tables]
        edges = [
            (child, fk.column, fk.parent)
            for fk in foreign_keys
            for child in fk.children
        ]
        # Encode names as integers to reduce the shuffle size.
        parent_index = translate(
            "parent_table", {name: i for i, name in enumerate(parent_tables)}
        )
        edge_index = coalesce(
            *(
                when((col("table_name") == child) & (col("link_column") == column), i)
                for i, (child, column, _) in enumerate(edges)
            )
        )
        parents_df = _get_existing_parent_ids(tables, *parent_tables).select(
            "parent_id", parent_index.alias("parent"), "found"
        )
        child_counts_df = (
            collect_references(tables, foreign_keys)
            .withColumns({"parent": parent_index, "edge": edge_index})
            .groupBy("parent_id", "parent")
            .agg(
                *(
                    count_if(col("edge") == i).alias(f"edge_{i}")
                    for i in range(len(edges))
                )
            )
            .join(parents_df, ["parent_id", "parent"], "left")
        )
        edge_metrics = (
            dict(zip(_EDGE_COLUMNS, edge)) | _link_aggregates(col(f"edge_{i}"))
            for i, edge in enumerate(edges)
        )
        return aggregate_to_rows(child_counts_df, edge_metrics)

    side_record_parents = {
        fk.parent
        for fk in DIRECT_REFERENCES
        if SIDE_RECORD in group_by_physical_table([fk.parent, *fk.children])
    }
    other_parents = {fk.parent for fk in DIRECT_REFERENCES} - side_record_parents
    return union_all(
        map(
            audit_parents,
            [
                sorted(side_record_parents),
                *([parent] for parent in sorted(other_parents)),
            ],
        )
    )


def polymorphic_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows whose polymorphic owner is missing, per table and exported object type."""
    tables = open_tables(spark, folder)
    group_cols = ["table_name", "object_type_id", "parent_table"]
    agg_exprs = (
        expr.alias(name) for name, expr in _link_aggregates(col("count")).items()
    )
    return (
        tables.row_ids(
            [SIDE_RECORD, "tenant", "invoice_detail"], "object_type_id", "object_id"
        )
        .withColumn("parent_table", translate("object_type_id", OWNER_TABLES))
        .dropna(subset="parent_table")
        .groupBy(*group_cols, col("object_id").alias("parent_id"))
        .count()
        .join(
            _get_existing_parent_ids(tables, *sorted(set(OWNER_TABLES.values()))),
            PARENT_KEY,
            "left",
        )
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .withColumnRenamed("table_name", "child_table")
    )


def cascade_integrity_check(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    cascade: Cascade = INACTIVE_ACCOUNT,
) -> DataFrame:
    """Count the rows that a cascading delete of the retired contacts would orphan.

    An empty result means the cascade is complete. Existing dangling references are excluded.
    """
    tables = open_tables(spark, folder)
    retired_df = tables.table("contact").filter(is_retired(policy))
    deleted_df = find_owned_rows(tables, retired_df, cascade.links, materialize).select(
        *ROW_KEY
    )
    orphaned_df = (
        collect_references(tables, ALL_REFERENCES)
        .join(rename_to_parent_key(deleted_df), PARENT_KEY)
        .join(deleted_df, ROW_KEY, "left_anti")
    )
    return (
        hide_partitioning(orphaned_df, ["parent_id"])
        .withColumnRenamed("table_name", "child_table")
        .groupBy(*_EDGE_COLUMNS)
        .agg(
            count("*").alias("violations"),
            count_distinct("parent_id").alias("removed_parents"),
        )
    )


def cascade_closure(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List all rows that must be deleted with the retired contacts to avoid leaving orphans."""
    tables = open_tables(spark, folder)
    return closure(
        tables, tables.labelled("contact").filter(is_retired(policy)), ALL_REFERENCES
    )
