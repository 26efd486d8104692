"""Retention rules for meter readings: purge old readings unless they were used for billing.

Billing references a reading by both GUID and ID, and the two keys do not always agree. The main
rule determines a reading's age from its import date and joins on GUID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from shelflife.functions.dates import before, since
from shelflife.operators.joins import flag_matches, unmatched
from shelflife.policy import Policy
from shelflife.sources.tables import Tables


def is_old(policy: Policy) -> Column:
    """Check whether a reading was imported before the cutoff date."""
    return before("date_imported", policy.reading_horizon)


def is_recent(policy: Policy) -> Column:
    """Check whether a reading was imported on or after the cutoff date."""
    return since("date_imported", policy.reading_horizon)


def first_recent_id(policy: Policy) -> Column:
    """Return the lowest recent reading ID. As a cutoff, it misses old readings with higher IDs."""
    return F.min(when(is_recent(policy), col("reading_id")))


def last_old_id(policy: Policy) -> Column:
    """Return the highest old reading ID. As a cutoff, it may have recent readings below it."""
    return F.max(when(is_old(policy), col("reading_id")))


def billing_key() -> Column:
    """Return the GUID join key. As in the source database, case is ignored but spaces are not."""
    return lower("guid").alias("billing_key")


def filter_unbilled(readings_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Return the readings whose GUID matches no usage row."""
    keyed_df = readings_df.select("*", billing_key())
    return unmatched(keyed_df, usage_df.select(billing_key())).drop("billing_key")


def with_billed_by_guid(readings_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add a ``billed_by_guid`` flag that is true if any usage row has the reading's GUID."""
    keyed_df = readings_df.select("*", billing_key())
    return flag_matches(
        keyed_df, usage_df.select(billing_key()), "billed_by_guid"
    ).drop("billing_key")


def with_billed_by_id(readings_df: DataFrame, usage_df: DataFrame) -> DataFrame:
    """Add a ``billed_by_id`` flag that is true if any usage row has the reading's ID."""
    return flag_matches(readings_df, usage_df.select("reading_id"), "billed_by_id")


def deletable_readings(tables: Tables, policy: Policy) -> DataFrame:
    """Return the readings imported before the cutoff date whose GUID was never billed."""
    return filter_unbilled(
        tables.table("reading").filter(is_old(policy)), tables.table("sm_usage")
    )
