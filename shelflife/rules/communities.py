"""Retention rules for communities: purge those retired for the full retention period and unused.

A contact is *marked* when staff gave it the closed type or renamed it with the retirement prefix,
*retired* when it is marked and has not been updated since the cutoff date, and *closed* when it is
retired and has no active tenant, recent batch or legal hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lower, when

from shelflife.functions.dates import before, since
from shelflife.functions.logic import holds
from shelflife.operators.frames import union_all
from shelflife.operators.joins import unmatched
from shelflife.policy import Policy
from shelflife.rules.accounts import moved_out_before
from shelflife.sources.schemas import COMMUNITY_OBJECT_TYPE
from shelflife.sources.tables import Tables

# Values the billing application uses to mark retirement and legal holds.
CLOSED_CONTACT_TYPE = 3
RETIRED_NAME_PREFIX = "ZY"
LEGAL_HOLD_ATTRIBUTE = "Legal Hold"


def has_closed_type() -> Column:
    """Check whether a contact has the closed contact type."""
    return holds(col("contact_type_id") == CLOSED_CONTACT_TYPE)


def has_retired_name() -> Column:
    """Check whether a contact's company name starts with the retirement prefix, ignoring case."""
    return holds(col("company_name").ilike(f"{RETIRED_NAME_PREFIX}%"))


def is_marked_retired() -> Column:
    """Check whether a contact is marked as retired by either its type or its name."""
    return has_closed_type() | has_retired_name()


def is_community() -> Column:
    """Check whether a contact is a community, or a row belongs to one."""
    return col("object_type_id") == COMMUNITY_OBJECT_TYPE


def is_stale(policy: Policy) -> Column:
    """Check whether a contact was last updated before the cutoff date."""
    return before("last_updated_on", policy.community_horizon)


def is_recently_updated(policy: Policy) -> Column:
    """Check whether a contact was updated on or after the cutoff date."""
    return since("last_updated_on", policy.community_horizon)


def is_retired(policy: Policy) -> Column:
    """Check whether a contact is both stale and marked as retired."""
    return is_stale(policy) & is_marked_retired()


def max_retired_id(policy: Policy) -> Column:
    """Return the highest retired contact ID, which is used as the contact cutoff ID."""
    return F.max(when(is_retired(policy), col("contact_id")))


def has_legal_hold() -> Column:
    """Check whether any attribute of a logical unit puts it under legal hold."""

    def is_hold_attribute(attribute: Column) -> Column:
        is_hold_type = (
            lower(attribute["attribute_type"]) == LEGAL_HOLD_ATTRIBUTE.lower()
        )
        return is_hold_type & (attribute["val_integer"] == 1)

    return holds(exists("unit_attributes", is_hold_attribute))


def get_unit_tree(tables: Tables) -> DataFrame:
    """Return logical units as ``node``/``parent`` edges, with ``marked`` flagging legal holds."""
    return tables.table("community_logical_unit").select(
        col("logical_unit_id").alias("node"),
        col("logical_unit_parent_id").alias("parent"),
        has_legal_hold().alias("marked"),
    )


def held_units(tables: Tables) -> DataFrame:
    """Return the units under legal hold as ``object_id``, a contact's key to its top-level unit."""
    return get_unit_tree(tables).filter("marked").select(col("node").alias("object_id"))


def get_active_tenancies(tables: Tables, policy: Policy) -> DataFrame:
    """Return the community ``contact_id`` of each tenancy not known to have ended by the cutoff."""
    is_active = is_community() & ~moved_out_before(policy.community_horizon)
    return (
        tables.table("tenant")
        .filter(is_active)
        .select(col("object_id").alias("contact_id"))
    )


def get_recent_batch_links(tables: Tables, policy: Policy) -> DataFrame:
    """Return ``contact_id``/``batch_id`` pairs for batches dated on or after the cutoff date."""
    recent_batches_df = tables.kinds("batch").filter(
        since("record_date", policy.community_horizon)
    )
    return (
        tables.kinds("contact_batch")
        .filter(col("parent_table") == "batch")
        .select("contact_id", col("parent_id").alias("batch_id"))
        .join(
            recent_batches_df.select(col("record_id").alias("batch_id")),
            "batch_id",
            "left_semi",
        )
    )


def closed_contacts(tables: Tables, policy: Policy) -> DataFrame:
    """Return retired contacts of any object type with no active tenancy, recent batch or hold."""
    in_use_df = union_all(
        [get_active_tenancies(tables, policy), get_recent_batch_links(tables, policy)]
    )
    retired_df = tables.table("contact").filter(is_retired(policy))
    return unmatched(
        unmatched(retired_df, in_use_df.select("contact_id")), held_units(tables)
    )


def closed_communities(tables: Tables, policy: Policy) -> DataFrame:
    """Return the :func:`closed_contacts` that are communities."""
    return closed_contacts(tables, policy).filter(is_community())
