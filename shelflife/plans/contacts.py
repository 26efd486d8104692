"""Purge accounts and communities along with their dependent rows.

With ``archive``, deleted rows are archived in full so ``restore-contacts`` can undo the purge.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelflife.errors import InputError
from shelflife.functions.logic import translate
from shelflife.operators.frames import create_local_df, collect_scalar
from shelflife.operators.joins import matched
from shelflife.operators.ranges import range_bounds
from shelflife.plans.batch_log import RANGE_SCHEMA, BatchLog
from shelflife.plans.cascade_run import CascadeRun
from shelflife.plans.removal import remove, build_run_name
from shelflife.plans.staging import stage_stale_accounts
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import cascades
from shelflife.rules.accounts import inactive_contacts, get_inactive_tenants
from shelflife.rules.communities import closed_communities, closed_contacts, held_units
from shelflife.rules.dictionary import DICTIONARY_TABLE, get_object_types
from shelflife.sources.schemas import CONTACT_OBJECT_TYPE, SIDE_RECORD
from shelflife.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


def _build_inactive_accounts_run(
    warehouse: Warehouse, policy: Policy, confirm: bool
) -> CascadeRun:
    return CascadeRun(
        warehouse,
        build_run_name("inactive_accounts", policy.account_horizon),
        cascades.INACTIVE_ACCOUNT,
        lambda: inactive_contacts(warehouse, policy),
        confirm,
    )


def purge_inactive_accounts(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    only: str | None = None,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete inactive accounts and their emails, invoices, addresses, phones and tenancies.

    ``only`` restricts the run to one of those tables; later runs can process the rest.
    """
    names = cascades.INACTIVE_ACCOUNT.tables
    if only is not None and only not in names:
        raise InputError(f"{only} is not one of {', '.join(names)}")
    run = _build_inactive_accounts_run(warehouse, policy, confirm)
    return run.with_steps(
        run.remove([only] if only else names, archive=archive), "delete_order"
    )


def resume_account_purge(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    width: int = 1000,
    confirm: bool = False,
) -> DataFrame:
    """Resume the account purge from each table's checkpoint in ``deletion_log``.

    Checkpoints and ranges are expressed in contact ids. Returns the logged ranges in which rows
    were deleted.
    """
    names = cascades.INACTIVE_ACCOUNT.tables
    batch_log = BatchLog(warehouse, names)
    run = _build_inactive_accounts_run(warehouse, policy, confirm)
    contact_id = col("contact_id")
    checkpoint = translate("table_name", batch_log.positions)
    remaining_df = run.rows_left(names, contact_id > checkpoint)
    if confirm and remaining_df.isEmpty():
        return create_local_df(warehouse.spark, [], RANGE_SCHEMA)
    bounds = range_bounds(
        contact_id, checkpoint, run.ledger.agg(F.max(contact_id)).scalar(), width
    )
    ranges_df = (
        remaining_df.select("table_name", *bounds)
        .groupBy("table_name", "batch_start_id", "batch_end_id")
        .agg(count("*").alias("records_deleted"))
    )
    with warehouse.change(confirm) as txn:
        remove(txn, f"{run.name}_resumed", remaining_df, names, run.cascade.step_of)
        return batch_log.append(txn, ranges_df)


def purge_staged_accounts(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Stage stale accounts, then delete them and their emails, payments, invoices and bills."""
    run = CascadeRun(
        warehouse,
        build_run_name("stale_accounts", policy.account_horizon),
        cascades.STALE_ACCOUNT,
        lambda: stage_stale_accounts(warehouse, policy, confirm=confirm),
        confirm,
    )
    return run.with_steps(run.remove(archive=archive), "step_number")


def require_held_contacts_kept(change: Transaction) -> None:
    """Abort the transaction if it deletes a contact whose unit is under legal hold."""
    held_df = matched(change.warehouse.table("contact"), held_units(change.warehouse))
    missing_df = held_df.select("contact_id").join(
        change.table("contact"), "contact_id", "left_anti"
    )
    change.require_none(missing_df, "a community under legal hold would be removed")


def purge_closed_communities(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete closed communities and their addresses, phones, notes and directly linked rows."""
    run = CascadeRun(
        warehouse,
        build_run_name("closed_communities", policy.community_horizon),
        cascades.COMMUNITY,
        lambda: closed_communities(warehouse, policy),
        confirm,
    )
    return run.remove(check=require_held_contacts_kept, archive=archive)


def purge_tenant_contacts(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete inactive tenants and their details, emails and links; return the audit trail."""
    run = CascadeRun(
        warehouse,
        build_run_name("tenant_contacts", policy.account_horizon),
        cascades.TENANT_CONTACT,
        lambda: get_inactive_tenants(warehouse, policy),
        confirm,
    )
    run.remove(archive=archive)
    return run.ledger.select("table_name", "row_id", "contact_id")


def purge_contacts_by_level(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete closed contacts of any type, cascading through the five levels under ``Contact``."""
    warehouse.require(
        DICTIONARY_TABLE, "contact", "tenant", SIDE_RECORD, "community_logical_unit"
    )
    contact_type_df = get_object_types(warehouse).filter(
        col("object_type") == "Contact"
    )
    type_id = collect_scalar(contact_type_df, F.min("object_type_id"))
    if type_id != CONTACT_OBJECT_TYPE:
        logger.warning(
            "the object type named Contact is %s; using %s",
            type_id,
            CONTACT_OBJECT_TYPE,
        )
    run = CascadeRun(
        warehouse,
        build_run_name("contacts_by_level", policy.community_horizon),
        cascades.FIVE_LEVELS,
        lambda: closed_contacts(warehouse, policy),
        confirm,
    )
    return run.with_steps(run.remove(archive=archive), "delete_level")
