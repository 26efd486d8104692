"""Pre-deletion checks: enforce the deletion limit and require a verified backup."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflife.errors import BackupRequired
from shelflife.plans.backup import (
    back_up,
    require_backed_up,
    require_backup_intact,
    verify_backup,
)
from shelflife.plans.removal import enforce_deletion_limit, preview
from shelflife.policy import Policy
from shelflife.sources import files
from shelflife.sources.schemas import group_by_physical_table
from shelflife.sources.tables import Tables
from shelflife.sources.text_dump import TextDump
from shelflife.sources.warehouse import Warehouse


def backup_acceptance_step(dump: TextDump, physical_table: str) -> str:
    """Return the name of the step recording that a purge of a table relied on this backup."""
    return f"backup/{dump.inventory_name()}/{physical_table}"


def _check_backup(tables: Tables, ledger: DataFrame, folder: str) -> list[str]:
    """Revalidate the backup on every call, since files can be corrupted and tables gain rows."""
    dump = TextDump(tables.spark, folder)
    if dump.is_complete():
        require_backup_intact(dump)
    else:
        verify_backup(tables, dump)
    return require_backed_up(tables, ledger, dump)


@contextmanager
def safeguards(
    warehouse: Warehouse,
    policy: Policy,
    backup_folder: str | None = None,
    *,
    take: bool = True,
) -> Iterator[None]:
    """Enforce the deletion limit and backup requirement for every deletion within the block.

    Each deletion calls the warehouse's guard first; a job with several phases or waves calls it
    once for all of them. The backup must be intact and contain every row to be deleted. With
    ``take``, a backup is created if ``backup_folder`` is new, but never to replace a missing one.
    """
    spark = warehouse.spark

    def check_deletion(
        tables: Tables, ledger: DataFrame, table_names: Sequence[str]
    ) -> None:
        enforce_deletion_limit(preview(tables, ledger, table_names), policy)
        if not backup_folder:
            if policy.require_backup:
                raise BackupRequired(
                    "the policy requires a backup; name its folder with --backup"
                )
            return
        backup_step = f"backup/{files.qualify_path(spark, backup_folder)}"
        if files.list_names(spark, backup_folder):
            to_delete_df = ledger.filter(col("table_name").isin(*table_names))
            physical_tables = _check_backup(tables, to_delete_df, backup_folder)
        elif take and not warehouse.is_done(backup_step):
            physical_tables = list(group_by_physical_table(table_names))
            back_up(tables, backup_folder, physical_tables)
        else:
            raise BackupRequired(f"the backup in {backup_folder} is missing")
        dump = TextDump(spark, backup_folder)
        steps = [
            backup_step,
            *(backup_acceptance_step(dump, table) for table in physical_tables),
        ]
        if not all(map(warehouse.is_done, steps)):
            with warehouse.change() as txn:
                for step in steps:
                    txn.finish(step)

    previous_guard, warehouse.guard = warehouse.guard, check_deletion
    try:
        yield
    finally:
        warehouse.guard = previous_guard
