"""Reports that profile table relationships from the data rather than the declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from shelflife.functions.dates import before
from shelflife.functions.measures import percent
from shelflife.operators.frames import explode_records, create_local_df, union_all
from shelflife.operators.joins import lookup_join
from shelflife.operators.links import ForeignKey, collect_references
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.cascades import CONTACT_DETAILS, FIVE_LEVELS
from shelflife.rules.communities import is_retired
from shelflife.rules.dictionary import get_object_types
from shelflife.sources.schemas import SIDE_RECORD
from shelflife.sources.warehouse import open_tables

POLYMORPHIC_TABLES = ("contact", "tenant", "invoice_detail", "email", *CONTACT_DETAILS)
OWNER_CANDIDATES = ("contact", "tenant", "community_logical_unit", "sm_bill", "invoice")

_DEPENDENT_TABLES = {
    "subscriptions": "subscription",
    "batches": "contact_batch",
    "banks": "bank",
    "unit_links": "contact_logical_unit",
    "profiles": "customer_profile",
    "emails": "email",
    "addresses": "address",
    "phones": "phone",
    "notes": "note",
    "tenants": "tenant",
}
_CONTACT_LINKS: list[ForeignKey] = [
    link for link in FIVE_LEVELS.links if link.parent == "contact"
]


def polymorphic_census(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and id range for each polymorphic table and known object type."""
    tables = open_tables(spark, folder)
    counts = (
        tables.row_ids(POLYMORPHIC_TABLES, "object_type_id")
        .groupBy("table_name", "object_type_id")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("min_id"),
            F.max("row_id").alias("max_id"),
        )
    )
    return counts.join(get_object_types(tables), "object_type_id").select(
        "table_name", "object_type_id", "object_type", "row_count", "min_id", "max_id"
    )


def polymorphic_target_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the parent table for each source table and object type by matching owner ids.

    Ids overlap across tables, so ties go to the smallest candidate table, which is the least
    likely to match by chance.
    """
    tables = open_tables(spark, folder)
    group_keys = ["source_table", "object_type_id"]
    owner_ids = (
        tables.table(SIDE_RECORD).select(*group_keys, "object_id").dropna().distinct()
    )
    id_membership = (
        tables.row_ids(OWNER_CANDIDATES)
        .groupBy(col("row_id").alias("object_id"))
        .agg(
            *(
                bool_or(col("table_name") == name).alias(name)
                for name in OWNER_CANDIDATES
            )
        )
    )
    per_candidate = (
        {"table_name": name, "matched_ids": col(name)} for name in OWNER_CANDIDATES
    )
    match_counts = (
        lookup_join(owner_ids, id_membership, "object_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("owner_ids"),
            *(count_if(name).alias(name) for name in OWNER_CANDIDATES),
        )
        .select(*group_keys, "owner_ids", explode_records(per_candidate))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("matched_ids"), "row_count", "table_name"
    )
    return match_counts.join(tables.row_counts(OWNER_CANDIDATES), "table_name").select(
        *group_keys,
        col("table_name").alias("candidate_table"),
        "owner_ids",
        "matched_ids",
        percent(col("matched_ids"), col("owner_ids")).alias("percentage"),
        col("row_count").alias("candidate_rows"),
        ((row_number().over(rank_window) == 1) & (col("matched_ids") > 0)).alias(
            "is_best"
        ),
    )


def link_table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and distinct keys in the unit hierarchy and the subscription and batch links."""
    tables = open_tables(spark, folder)
    child_units = tables.labelled("community_logical_unit").dropna(
        subset="logical_unit_parent_id"
    )
    relationships = [
        (
            "logical_unit_hierarchy",
            child_units,
            {"distinct_parents": "logical_unit_parent_id"},
        ),
        (
            "subscription_to_contact",
            tables.labelled("subscription"),
            {"distinct_contacts": "contact_id"},
        ),
        (
            "batch_to_contact",
            tables.labelled("contact_batch"),
            {"distinct_parents": "parent_id", "distinct_contacts": "contact_id"},
        ),
    ]
    link_stats = union_all(
        df.agg(
            lit(name).alias("relationship"),
            count("*").alias("row_count"),
            *(
                count_distinct(column).alias(metric)
                for metric, column in key_columns.items()
            ),
            F.min("row_id").alias("min_id"),
            F.max("row_id").alias("max_id"),
        )
        for name, df, key_columns in relationships
    )
    return link_stats.select(
        "relationship",
        "row_count",
        "distinct_parents",
        "distinct_contacts",
        "min_id",
        "max_id",
    )


def contact_dependency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that reference each contact through a direct or polymorphic foreign key."""
    tables = open_tables(spark, folder)
    count_exprs = [
        count_if(col("table_name") == name).alias(column)
        for column, name in _DEPENDENT_TABLES.items()
    ]
    dependents = (
        collect_references(tables, _CONTACT_LINKS)
        .groupBy(col("parent_id").alias("contact_id"))
        .agg(*count_exprs, count("*").alias("total_dependents"))
    )
    return (
        tables.table("contact")
        .select("contact_id", "contact_type_id")
        .join(dependents, "contact_id", "left")
        .fillna(0, [*_DEPENDENT_TABLES, "total_dependents"])
    )


def retired_contact_dependents(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    contact_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Count the rows in each table that directly reference retired contacts.

    If ``contact_ids`` is given, count references to those contacts instead, retired or not.
    """
    tables = open_tables(spark, folder)
    contact_filter = (
        col("contact_id").isin(*contact_ids) if contact_ids else is_retired(policy)
    )
    per_contact = (
        collect_references(tables, _CONTACT_LINKS)
        .groupBy("table_name", col("parent_id").alias("contact_id"))
        .count()
        .join(
            tables.table("contact").filter(contact_filter).select("contact_id"),
            "contact_id",
        )
    )
    links = [(child, link.column) for link in _CONTACT_LINKS for child in link.children]
    per_table = per_contact.groupBy("table_name").agg(
        F.sum("count").alias("dependent_rows"),
        count("*").alias("contacts"),
        F.max("count").alias("most_per_contact"),
    )
    child_tables = create_local_df(
        spark, links, "table_name string, link_column string"
    )
    return child_tables.join(per_table, "table_name", "left").fillna(0)


def old_batch_children(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the contact links and details of each batch before the community retention cutoff."""
    tables = open_tables(spark, folder)
    child_counts = (
        tables.kinds("contact_batch", "batch_detail")
        .filter(col("parent_table") == "batch")
        .groupBy(col("parent_id").alias("batch_id"))
        .agg(
            count_if(col("source_table") == "contact_batch").alias("contact_count"),
            count_if(col("source_table") == "batch_detail").alias("detail_count"),
        )
    )
    return (
        tables.kinds("batch")
        .filter(before("record_date", policy.community_horizon))
        .select(
            col("record_id").alias("batch_id"),
            col("record_date").alias("created_date"),
            col("body_text").alias("batch_type"),
        )
        .join(child_counts, "batch_id", "left")
        .fillna(0, ["contact_count", "detail_count"])
    )
