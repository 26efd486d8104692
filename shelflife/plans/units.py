"""Purge the unit trees of closed communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from shelflife.operators.hierarchy import find_root_ancestors, compute_subtree_totals
from shelflife.operators.joins import flag_matches, lookup_join, matched, unmatched
from shelflife.plans.removal import to_ledger, remove, build_run_name
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.communities import closed_contacts, is_community, get_unit_tree
from shelflife.session import materialize
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse

UNITS_TABLE = "community_logical_unit"


def _get_retired_root_units(tables: Tables, closed_contacts_df: DataFrame) -> DataFrame:
    """Return the root units (``top``) whose communities are all closed."""
    communities_df = tables.table("contact").filter(is_community())
    return (
        flag_matches(communities_df, closed_contacts_df.select("contact_id"), "closed")
        .groupBy(col("object_id").alias("top"))
        .agg(bool_and("closed").alias("all_closed"))
        .filter("all_closed")
        .select("top")
    )


def get_retired_tree_nodes(tables: Tables, closed_contacts_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the closed contacts' trees, excluding trees with any legal hold."""
    units_df = get_unit_tree(tables)
    rooted_df = (
        find_root_ancestors(units_df)
        .filter(col("status") == "rooted")
        .select("node", "top")
    )
    retired_df = lookup_join(
        rooted_df, _get_retired_root_units(tables, closed_contacts_df), "top", "inner"
    )
    retired_df = materialize(retired_df.join(units_df, "node"))
    return unmatched(retired_df, retired_df.filter("marked").select("top"))


def get_retired_units(tables: Tables, policy: Policy) -> DataFrame:
    """Return the units from :func:`get_retired_tree_nodes` with their root and deletion round."""
    deletable_df = materialize(
        get_retired_tree_nodes(tables, closed_contacts(tables, policy))
    )
    return deletable_df.join(compute_subtree_totals(deletable_df), "node").select(
        col("node").alias("logical_unit_id"),
        col("top").alias("top_unit_id"),
        (col("height") + 1).cast("int").alias("delete_round"),
    )


def purge_community_units(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Delete and list the unit trees of closed communities, skipping trees with any legal hold.

    ``delete_round`` orders the units from the leaves upwards, as the source database's foreign
    key requires.
    """
    retired_units_df = get_retired_units(warehouse, policy)
    run_name = build_run_name("community_units", policy.community_horizon)
    with warehouse.change(confirm) as txn:
        ledger = txn.append(
            run_name,
            to_ledger(retired_units_df, UNITS_TABLE, "top_unit_id", "delete_round"),
        )
        remove(txn, run_name, ledger, [UNITS_TABLE])
        deleted_parents_df = ledger.select(
            col("row_id").alias("logical_unit_parent_id")
        )
        txn.require_none(
            matched(txn.table(UNITS_TABLE), deleted_parents_df).select(
                "logical_unit_id"
            ),
            "a retained unit has a removed parent",
        )
    return ledger.drop("table_name").withColumnRenamed("row_id", "logical_unit_id")
