"""Retention rules for side table rows: orphaned records, email content, logs and tokens."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shelflife.errors import InputError
from shelflife.functions.dates import before
from shelflife.functions.logic import any_of, holds
from shelflife.operators.links import ROW_KEY, Materializer, unstored
from shelflife.policy import Policy
from shelflife.rules.cascades import CONTACT_DETAILS, EMAIL_CONTENT_KINDS
from shelflife.sources.schemas import CONTACT_OBJECT_TYPE, TABLE_SCHEMAS
from shelflife.sources.tables import Tables

ORPHAN_KINDS = ("email", *CONTACT_DETAILS)


def orphans(tables: Tables, materializer: Materializer = unstored) -> DataFrame:
    """Return the row key and ``reason`` for rows with a missing contact and their email content."""
    contact_ids_df = tables.table("contact").select(
        col("contact_id").alias("object_id")
    )
    reason = when(col("object_id").isNull(), "no_owner_id").otherwise("missing_contact")
    orphans_df = materializer(
        tables.labelled(*ORPHAN_KINDS)
        .filter(col("object_type_id") == CONTACT_OBJECT_TYPE)
        .join(contact_ids_df, "object_id", "left_anti")
        .select(*ROW_KEY, reason.alias("reason"))
    )
    emails_df = orphans_df.filter(col("table_name") == "email")
    content_df = (
        tables.labelled(*EMAIL_CONTENT_KINDS)
        .filter(col("parent_table") == "email")
        .join(
            emails_df.select(col("row_id").alias("parent_id")), "parent_id", "left_semi"
        )
        .select(*ROW_KEY, lit("orphaned_email").alias("reason"))
    )
    return orphans_df.unionByName(materializer(content_df))


def email_content(tables: Tables, policy: Policy) -> DataFrame:
    """Return every attachment and preview with its email's ID and date and an ``expired`` flag."""
    emails_df = tables.kinds("email").select(
        col("record_id").alias("email_id"), col("record_date").alias("email_date")
    )
    is_email_expired = holds(
        before("email_date", policy.horizon(policy.attachment_years))
    )
    return (
        tables.labelled(*EMAIL_CONTENT_KINDS)
        .withColumn("email_id", when(col("parent_table") == "email", col("parent_id")))
        .join(emails_df, "email_id", "left")
        .select(
            *ROW_KEY,
            "email_id",
            "email_date",
            "size_bytes",
            is_email_expired.alias("expired"),
        )
    )


def horizons(policy: Policy) -> dict[str, datetime]:
    """Return the cutoff date for each ``side_record`` kind that expires by its own date."""
    cutoff_dates = {
        kind: policy.horizon(years) for kind, years in policy.side_table_years.items()
    }
    if not cutoff_dates or cutoff_dates.keys() & TABLE_SCHEMAS.keys():
        raise InputError("side_table_years must name one or more kinds of side_record")
    return cutoff_dates


def is_expired(policy: Policy) -> Column:
    """Check whether a ``side_record`` row is dated before the cutoff date for its kind."""
    return holds(
        any_of(
            (col("source_table") == kind) & before("record_date", cutoff_date)
            for kind, cutoff_date in horizons(policy).items()
        )
    )
