"""Deletion rules for accounts of former residents with no activity in the retention period.

An *inactive* account has at least one move-out before the retention cutoff and no invoice, journal
entry, note or email since the cutoff. A *stale* account's latest past move-out, invoice posting
and note all precede the cutoff.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, when

from shelflife.functions.dates import before, parse_timestamp, since
from shelflife.functions.logic import any_of, holds
from shelflife.operators.frames import union_all
from shelflife.policy import Policy
from shelflife.sources.schemas import (
    CONTACT_OBJECT_TYPE,
    SIDE_RECORD,
    TENANT_OBJECT_TYPE,
)
from shelflife.sources.tables import Tables

# Source tables that count as account activity, mapped to the object type their rows must have.
ACTIVITY_OBJECT_TYPES = {
    "invoice": CONTACT_OBJECT_TYPE,
    "journal_entry": CONTACT_OBJECT_TYPE,
    "note": TENANT_OBJECT_TYPE,
    "email": CONTACT_OBJECT_TYPE,
}


def _is_activity(*source_tables: str) -> Column:
    return col("object_id").isNotNull() & any_of(
        (col("source_table") == name)
        & (col("object_type_id") == ACTIVITY_OBJECT_TYPES[name])
        for name in source_tables
    )


def moved_out_before(cutoff: datetime) -> Column:
    """Check whether a tenancy ended before ``cutoff``; false for a null or unparseable end date."""
    return holds(before(parse_timestamp("to_date"), cutoff))


def extract_activity(side_records: DataFrame) -> DataFrame:
    """Return ``contact_id``, ``source_table`` and ``record_date`` of each dated activity record."""
    activity = side_records.filter(
        _is_activity(*ACTIVITY_OBJECT_TYPES) & col("record_date").isNotNull()
    )
    return activity.select(
        col("object_id").alias("contact_id"), "source_table", "record_date"
    )


def get_recent_activity(tables: Tables, policy: Policy) -> DataFrame:
    """Return activity records dated on or after the account retention cutoff."""
    return extract_activity(tables.table(SIDE_RECORD)).filter(
        since("record_date", policy.account_horizon)
    )


def summarize_tenancy_history(tables: Tables, policy: Policy) -> DataFrame:
    """Return each resident's latest pre-cutoff move-out and counts of old and other tenancies."""
    ended_before_cutoff = moved_out_before(policy.account_horizon)
    return (
        tables.table("tenant")
        .filter(col("contact_id").isNotNull())
        .select(
            "contact_id",
            when(ended_before_cutoff, parse_timestamp("to_date")).alias("old_move_out"),
        )
        .groupBy("contact_id")
        .agg(
            F.max("old_move_out").alias("last_move_out"),
            count("old_move_out").alias("old_tenancies"),
            count_if(col("old_move_out").isNull()).alias("other_tenancies"),
        )
    )


def inactive_contacts(tables: Tables, policy: Policy) -> DataFrame:
    """Return contacts with a pre-cutoff move-out and no recent activity, plus tenancy history."""
    active_contact_ids = (
        get_recent_activity(tables, policy).select("contact_id").distinct()
    )
    return (
        summarize_tenancy_history(tables, policy)
        .filter(col("old_tenancies") > 0)
        .join(tables.table("contact"), "contact_id")
        .join(active_contact_ids, "contact_id", "left_anti")
    )


def get_inactive_tenants(tables: Tables, policy: Policy) -> DataFrame:
    """Return the :func:`inactive_contacts` with the tenant object type."""
    return inactive_contacts(tables, policy).filter(
        col("object_type_id") == TENANT_OBJECT_TYPE
    )


def stale_accounts(tables: Tables, policy: Policy) -> DataFrame:
    """Return former residents whose ``last_activity_date`` is before the retention cutoff.

    They need not exist in ``contact``. Invoices are dated by their journal entry's posting date.
    """
    contact_id = col("object_id").alias("contact_id")
    move_outs = (
        tables.table("tenant")
        .filter(col("contact_id").isNotNull() & moved_out_before(policy.as_of))
        .select("contact_id", parse_timestamp("to_date").alias("moved_out"))
    )
    journal_entries = tables.kinds("journal_entry").select(
        col("record_id").alias("parent_id"), "record_date"
    )
    side_records = tables.table(SIDE_RECORD)
    postings = (
        side_records.filter(
            _is_activity("invoice") & (col("parent_table") == "journal_entry")
        )
        .select(contact_id, "parent_id")
        .join(journal_entries, "parent_id")
    )
    notes = side_records.filter(_is_activity("note")).select(contact_id, "record_date")
    return (
        union_all([move_outs, postings, notes])
        .groupBy("contact_id")
        .agg(
            F.max("moved_out").alias("moved_out"),
            F.max("record_date").alias("record_date"),
        )
        .filter(col("moved_out").isNotNull())
        .select(
            "contact_id",
            greatest("moved_out", "record_date").alias("last_activity_date"),
        )
        .filter(before("last_activity_date", policy.account_horizon))
    )
