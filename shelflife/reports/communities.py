"""Reports on how communities are marked as retired and what blocks their deletion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    row_number,
    when,
)

from shelflife.functions.dates import days_until
from shelflife.functions.logic import holds
from shelflife.operators.frames import aggregate_to_rows, union_all
from shelflife.operators.joins import flag_matches, lookup_join
from shelflife.operators.ranges import count_ids_within_cutoffs
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import communities as rule
from shelflife.rules.dictionary import get_contact_types
from shelflife.sources.warehouse import open_tables

# Substrings that suggest a contact type represents a closed entity or a community.
CLOSED_KEYWORDS = (
    "clos",
    "inact",
    "term",
    "end",
    "zy",
    "dead",
    "cancel",
    "expir",
    "suspend",
)
COMMUNITY_KEYWORDS = ("commun", "proper", "build", "complex", "site", "location")


def _reason_conditions() -> dict[str, Column]:
    has_closed_type = rule.has_closed_type()
    has_retired_name = rule.has_retired_name()
    return {
        "closed_only": has_closed_type & ~has_retired_name,
        "prefix_only": has_retired_name & ~has_closed_type,
        "both": has_closed_type & has_retired_name,
    }


def community_candidate_reasons(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count contacts marked retired by closed type, name prefix or both, with a cutoff for each."""
    contacts_df = open_tables(spark, folder).labelled("contact")
    is_stale = rule.is_stale(policy)
    reasons_df = aggregate_to_rows(
        contacts_df,
        (
            {
                "table_name": "contact",
                "reason": reason,
                "contacts": count_if(condition),
                "communities": count_if(condition & rule.is_community()),
                "stale_contacts": count_if(condition & is_stale),
                "cutoff_id": F.max(when(condition & is_stale, col("contact_id"))),
            }
            for reason, condition in _reason_conditions().items()
        ),
    )
    recent_df = contacts_df.filter(rule.is_recently_updated(policy))
    return count_ids_within_cutoffs(reasons_df, recent_df, "recent_under_cutoff").drop(
        "table_name"
    )


def marked_contact_examples(
    spark: SparkSession, folder: str, examples: int = 10
) -> DataFrame:
    """Return the first contacts per retirement reason, to manually verify that they are closed."""
    tables = open_tables(spark, folder)
    examples_df = union_all(
        tables.table("contact")
        .filter(condition)
        .orderBy("contact_id")
        .limit(examples)
        .withColumn("reason", lit(reason))
        for reason, condition in _reason_conditions().items()
    )
    return lookup_join(
        examples_df, get_contact_types(tables), "contact_type_id"
    ).select("reason", "contact_id", "company_name", "contact_type", "last_updated_on")


def community_blockers(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the deletion blockers for each community marked as retired."""
    tables = open_tables(spark, folder)
    usage_df = (
        union_all(
            [
                rule.get_active_tenancies(tables, policy),
                rule.get_recent_batch_links(tables, policy),
            ]
        )
        .groupBy("contact_id")
        .agg(
            count_if(col("batch_id").isNull()).alias("active_tenants"),
            count_distinct("batch_id").alias("recent_batches"),
        )
    )
    candidates_df = tables.table("contact").filter(
        rule.is_community() & rule.is_marked_retired()
    )
    is_unused = (col("active_tenants") == 0) & (col("recent_batches") == 0)
    return (
        flag_matches(candidates_df, rule.held_units(tables), "legal_hold")
        .join(usage_df, "contact_id", "left")
        .withColumn("is_stale", holds(rule.is_stale(policy)))
        .select(
            "contact_id", "is_stale", "active_tenants", "recent_batches", "legal_hold"
        )
        .fillna(0, ["active_tenants", "recent_batches"])
        .withColumn("deletable", col("is_stale") & is_unused & ~col("legal_hold"))
    )


def contact_safety_investigation(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, top: int = 50
) -> DataFrame:
    """Return the most recently updated contacts with ids at or below the contact cutoff."""
    tables = open_tables(spark, folder)
    contacts_df = tables.table("contact")
    cutoff_id = contacts_df.agg(rule.max_retired_id(policy)).scalar()
    at_risk_df = contacts_df.filter(
        (col("contact_id") <= cutoff_id) & rule.is_recently_updated(policy)
    )
    sort_order = [desc("last_updated_on"), asc("contact_id")]
    return (
        lookup_join(at_risk_df, get_contact_types(tables), "contact_type_id", "inner")
        .orderBy(*sort_order)
        .limit(top)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("review_rank"),
            "contact_id",
            "company_name",
            "first_name",
            "last_name",
            "last_updated_on",
            "contact_type",
            days_until("last_updated_on", policy.as_of).alias("days_since_update"),
        )
    )


def contact_type_report(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize usage, name keyword matches and stale contacts for each contact type."""
    tables = open_tables(spark, folder)
    stale_updated_on = when(rule.is_stale(policy), col("last_updated_on"))
    usage_df = (
        tables.table("contact")
        .groupBy("contact_type_id")
        .agg(
            count("*").alias("contact_count"),
            count(stale_updated_on).alias("old_contacts"),
            F.min(stale_updated_on).alias("oldest_update"),
            F.max(stale_updated_on).alias("newest_update"),
        )
    )

    def matches_keywords(keywords: tuple[str, ...]) -> Column:
        return holds(lower("contact_type").rlike("|".join(keywords)))

    # An unpartitioned window is safe here: there is only one row per contact type.
    usage_window = Window.orderBy(desc("contact_count"), "contact_type_id")
    return (
        get_contact_types(tables)
        .join(usage_df, "contact_type_id", "left")
        .fillna(0, ["contact_count", "old_contacts"])
        .select(
            "contact_type_id",
            "contact_type",
            "contact_count",
            row_number().over(usage_window).alias("usage_rank"),
            matches_keywords(CLOSED_KEYWORDS).alias("looks_closed"),
            matches_keywords(COMMUNITY_KEYWORDS).alias("looks_community"),
            "old_contacts",
            "oldest_update",
            "newest_update",
        )
    )
