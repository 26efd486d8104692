"""Reports on inactive resident accounts and the risk of deleting active ones by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import accounts as rule
from shelflife.sources.warehouse import open_tables

_ACTIVITY_KIND_BY_COLUMN = {
    "recent_invoices": "invoice",
    "recent_journal_entries": "journal_entry",
    "recent_notes": "note",
    "recent_emails": "email",
}


def inactive_accounts(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the accounts that moved out before the retention cutoff and have no activity since."""
    inactive_df = rule.inactive_contacts(open_tables(spark, folder), policy)
    return inactive_df.select(
        "contact_id", "last_move_out", "old_tenancies", "other_tenancies"
    )


def account_cutoff_violations(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the active contacts that a range delete up to the highest inactive id would remove."""
    tables = open_tables(spark, folder)
    cutoff_id = rule.inactive_contacts(tables, policy).agg(F.max("contact_id")).scalar()
    activity_counts = [
        count_if(col("source_table") == kind).alias(name)
        for name, kind in _ACTIVITY_KIND_BY_COLUMN.items()
    ]
    in_range_df = (
        tables.table("contact")
        .select("contact_id")
        .filter(col("contact_id") <= cutoff_id)
    )
    return (
        rule.get_recent_activity(tables, policy)
        .groupBy("contact_id")
        .agg(*activity_counts, F.max("record_date").alias("last_activity"))
        .join(in_range_df, "contact_id")
    )


def account_rule_conflicts(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Cross-check the inactive and stale account rules for false positives.

    Neither rule excludes accounts with an open tenancy, so an account is ``CLEAR`` only if both
    rules select it and all its tenancies ended before the retention cutoff.
    """
    tables = open_tables(spark, folder)
    residents_df = rule.summarize_tenancy_history(tables, policy).select(
        "contact_id", (col("other_tenancies") > 0).alias("has_live_tenancy")
    )
    rules_by_flag = {
        "is_inactive": rule.inactive_contacts,
        "is_stale": rule.stale_accounts,
    }
    for flag_col, apply_rule in rules_by_flag.items():
        flagged_df = apply_rule(tables, policy).select(
            "contact_id", lit(True).alias(flag_col)
        )
        residents_df = residents_df.join(flagged_df, "contact_id", "left").fillna(
            False, [flag_col]
        )
    is_clear = col("is_inactive") & col("is_stale") & ~col("has_live_tenancy")
    return residents_df.filter(col("is_inactive") | col("is_stale")).select(
        "contact_id",
        "is_inactive",
        "is_stale",
        "has_live_tenancy",
        when(is_clear, "CLEAR").otherwise("REVIEW").alias("verdict"),
    )
