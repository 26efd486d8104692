"""Entry points for purging tables from a cutoff report: dry run, execution and full cleanup."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from shelflife.errors import InputError
from shelflife.functions.logic import holds
from shelflife.functions.measures import exceeds_percent
from shelflife.operators.frames import union_all
from shelflife.operators.links import ROW_KEY, find_owned_rows
from shelflife.plans.cascade_run import CascadeRun
from shelflife.plans.cutoffs import identify_cutoffs
from shelflife.plans.readings import build_id_rule_ledger
from shelflife.plans.removal import (
    to_ledger,
    read_logged_counts,
    preview,
    remove,
    build_run_name,
)
from shelflife.plans.safeguards import safeguards
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.accounts import inactive_contacts
from shelflife.rules.cascades import ANY_CONTACT, COMMUNITY, INACTIVE_ACCOUNT
from shelflife.rules.communities import closed_contacts, is_community
from shelflife.rules.readings import deletable_readings
from shelflife.session import materialize
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse

EXECUTED_TABLES = ("reading", "contact", "side_record")
PLANNED_TABLES = ("reading", *INACTIVE_ACCOUNT.tables)
PHASES = ("readings", "communities", "others")
PHASES_BY_TARGET = {
    "reading": PHASES[:1],
    "community": PHASES[1:2],
    "contact": PHASES[1:],
}

# Batch sizes (rows per transaction) for deletes from the source database, by table size.
LARGE_TABLE_ROWS = 100_000_000
LARGE_TABLE_BATCH = 1000
SMALL_TABLE_ROWS = 1_000_000
SMALL_TABLE_BATCH = 10_000
MEDIUM_TABLE_BATCH = 5000


def _batch_size_for(row_count: Column) -> Column:
    return (
        when(row_count > LARGE_TABLE_ROWS, LARGE_TABLE_BATCH)
        .when(row_count < SMALL_TABLE_ROWS, SMALL_TABLE_BATCH)
        .otherwise(MEDIUM_TABLE_BATCH)
    )


def batch_sizes(
    tables: Tables, names: Collection[str], policy: Policy
) -> dict[str, int]:
    """Return each table's batch size from the policy, or a default based on its row count."""
    defaults_df = tables.row_counts(names).select(
        "table_name", _batch_size_for(col("row_count"))
    )
    return {
        name: policy.batch_sizes.get(name, default)
        for name, default in defaults_df.collect()
    }


def build_plan_ledger(tables: Tables, cutoff: int | None, policy: Policy) -> DataFrame:
    """Build the ledger of deletable readings below ``cutoff`` and of inactive accounts.

    Rows belonging to an account include its ``contact_id``.
    """
    readings_df = deletable_readings(tables, policy).filter(
        col("reading_id") < lit(cutoff)
    )
    contacts_df = inactive_contacts(tables, policy)
    account_ledger = find_owned_rows(
        tables, contacts_df, INACTIVE_ACCOUNT.links, materialize
    )
    return union_all([to_ledger(readings_df, "reading"), account_ledger]).select(
        *ROW_KEY, "contact_id"
    )


def dry_run(
    tables: Tables, report_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the rows the reading and account purges would delete and check the deletion limits.

    Starts from the first id, ignoring logged checkpoints, and does not write to any table.
    """
    cutoff = read_cutoff(tables.spark, report_path, "reading", policy.reading_horizon)
    return summarize_plan(tables, build_plan_ledger(tables, cutoff, policy), policy)


def summarize_plan(tables: Tables, ledger: DataFrame, policy: Policy) -> DataFrame:
    """Return the row count, rows to delete, batch size and limit checks for each planned table."""
    to_delete = col("rows_deleted")
    total_rows = col("rows_deleted") + col("rows_retained")
    within_limit = ~exceeds_percent(to_delete, total_rows, policy.max_deletion_percent)
    # The unpartitioned window is cheap: its input is one row per planned table.
    return preview(tables, ledger, PLANNED_TABLES).select(
        "table_name",
        total_rows.alias("total_rows"),
        to_delete.alias("rows_to_delete"),
        _batch_size_for(total_rows).alias("batch_size"),
        exceeds_percent(to_delete, total_rows, 10).alias("over_10_percent"),
        exceeds_percent(to_delete, total_rows, 50).alias("over_50_percent"),
        bool_and(within_limit).over(Window.partitionBy()).alias("may_execute"),
    )


def get_closed_contacts_within_cutoff(
    tables: Tables, cutoff: int | None, policy: Policy
) -> DataFrame:
    """Return the closed contacts with an id at or below the report's cutoff."""
    return closed_contacts(tables, policy).filter(col("contact_id") <= lit(cutoff))


def build_execution_ledger(
    tables: Tables, cutoffs: Mapping[str, int | None], policy: Policy
) -> DataFrame:
    """Build and materialize the ledger for the given ``reading`` and ``contact`` cutoffs."""
    ledgers = []
    if "reading" in cutoffs:
        ledgers.append(
            materialize(build_id_rule_ledger(tables, cutoffs["reading"], policy))
        )
    if "contact" in cutoffs:
        closed_df = get_closed_contacts_within_cutoff(
            tables, cutoffs["contact"], policy
        )
        ledgers.append(
            find_owned_rows(tables, closed_df, ANY_CONTACT.links, materialize)
        )
    return union_all(ledgers)


def execute(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    target: str | None = None,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Purge readings, then closed communities, then other closed contacts; return counts by phase.

    ``target`` selects ``reading``, ``community`` or ``contact`` (which includes communities). Each
    phase is committed together with its log rows, and a restart skips completed phases. A report
    with different cutoffs starts new phases, so a rollout can raise the cutoffs incrementally.
    With ``archive``, contacts and their dependent rows are archived for ``restore-contacts``.
    """
    if target is not None and target not in PHASES_BY_TARGET:
        raise InputError(
            f"the target must be one of {', '.join(PHASES_BY_TARGET)}, not {target}"
        )
    phases = PHASES_BY_TARGET[target] if target else PHASES
    horizons = {"reading": policy.reading_horizon, "contact": policy.community_horizon}
    cutoff_tables = {
        "reading" if phase == "readings" else "contact" for phase in phases
    }
    cutoffs = {
        name: read_cutoff(warehouse.spark, report_path, name, horizons[name])
        for name in cutoff_tables
    }
    guarded = confirm and warehouse.guard
    with (
        _guard_phases(warehouse, cutoffs, phases, policy) if guarded else nullcontext()
    ) as ledger:
        return _run_phases(warehouse, cutoffs, phases, policy, ledger, archive, confirm)


def _contact_run_name(cutoffs: Mapping[str, int | None], policy: Policy) -> str:
    return build_run_name(
        f"closed_contacts_to_{cutoffs['contact']}", policy.community_horizon
    )


def _run_phases(
    warehouse: Warehouse,
    cutoffs: Mapping[str, int | None],
    phases: tuple[str, ...],
    policy: Policy,
    ledger: DataFrame | None,
    archive: bool,
    confirm: bool,
) -> DataFrame:
    """Run the phases and return their counts, reusing the combined ``ledger`` if provided."""
    is_reading = col("table_name") == "reading"
    counts = {}

    def select_readings() -> DataFrame:
        if ledger is None:
            return build_id_rule_ledger(warehouse, cutoffs["reading"], policy)
        return ledger.filter(is_reading).select("table_name", "row_id")

    def select_contacts() -> DataFrame:
        if ledger is None:
            return get_closed_contacts_within_cutoff(
                warehouse, cutoffs["contact"], policy
            )
        return ledger.filter(~is_reading)

    if "reading" in cutoffs:
        run_name = build_run_name(
            f"readings_to_{cutoffs['reading']}", policy.reading_horizon
        )
        counts["readings"] = _run_reading_phase(
            warehouse, run_name, select_readings(), confirm
        )
    if "contact" in cutoffs:
        run = CascadeRun(
            warehouse,
            _contact_run_name(cutoffs, policy),
            ANY_CONTACT,
            select_contacts,
            confirm,
        )
        purge = partial(run.remove, archive=archive)
        counts["communities"] = purge(
            COMMUNITY.tables, phase=("communities", is_community())
        )
        if "others" in phases:
            counts["others"] = purge(phase=("others", ~holds(is_community())))
    return union_all(
        df.select(lit(name).alias("phase"), "*") for name, df in counts.items()
    )


@contextmanager
def _guard_phases(
    warehouse: Warehouse,
    cutoffs: Mapping[str, int | None],
    phases: tuple[str, ...],
    policy: Policy,
) -> Iterator[DataFrame]:
    """Run the guard once over all phases before any delete, and yield the combined ledger."""

    def get_ledger(name: str) -> DataFrame:
        if name == "contact" and warehouse.has(
            run_name := _contact_run_name(cutoffs, policy)
        ):
            # A restart resumes from the persisted ledger, even if the rule now selects other rows.
            return warehouse.table(run_name).join(
                warehouse.row_ids(ANY_CONTACT.tables), ROW_KEY
            )
        return build_execution_ledger(warehouse, {name: cutoffs[name]}, policy)

    ledger = to_delete_df = union_all(map(get_ledger, cutoffs))
    if phases == PHASES_BY_TARGET["community"]:
        to_delete_df = ledger.filter(is_community())
    tables = {"reading": ["reading"], "contact": ANY_CONTACT.tables}
    with warehouse.admitted(
        to_delete_df, [name for cutoff in cutoffs for name in tables[cutoff]]
    ):
        yield ledger


def _run_reading_phase(
    warehouse: Warehouse, run_name: str, to_delete_df: DataFrame, confirm: bool
) -> DataFrame:
    if warehouse.is_done(run_name):
        return read_logged_counts(warehouse, run_name)
    with warehouse.change(confirm) as txn:
        ledger = txn.append(run_name, to_delete_df)
        txn.finish(run_name)
        return remove(txn, run_name, ledger, ["reading"])


def _sum_counts_by_table(phases: DataFrame) -> DataFrame:
    """Sum the phase counts per table. A table's original size is its maximum across phases."""
    total_rows = F.max(col("rows_deleted") + col("rows_retained"))
    deleted = F.sum("rows_deleted")
    return phases.groupBy("table_name").agg(
        deleted.alias("rows_deleted"), (total_rows - deleted).alias("rows_retained")
    )


def guarded_execute(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    target: str | None = None,
    backup_folder: str | None = None,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Purge readings and closed contacts, after checking the deletion limit and taking a backup.

    A restart reuses the backup verified by the first attempt.
    """
    with safeguards(warehouse, policy, backup_folder):
        return _sum_counts_by_table(
            execute(
                warehouse,
                report_path,
                policy,
                target=target,
                archive=archive,
                confirm=confirm,
            )
        )


def full_cleanup(
    warehouse: Warehouse,
    report_path: str,
    backup_folder: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Run the cleanup end to end: identify cutoffs, preview, check the limit, back up and purge.

    If interrupted, resume with :func:`guarded_execute` and the saved report.
    """
    identify_cutoffs(warehouse, report_path, policy)
    return guarded_execute(
        warehouse,
        report_path,
        policy,
        backup_folder=backup_folder,
        archive=archive,
        confirm=confirm,
    )
