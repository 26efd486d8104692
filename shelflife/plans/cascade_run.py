"""Resumable cascading delete of contacts and their dependent rows.

The first attempt persists a ledger of the selected contacts and all their dependent rows, computed
before any table is modified. Deletes are driven only by that ledger, so deleting tenancies cannot
make a contact ineligible, and deleting emails cannot orphan their attachments. All tables are then
committed atomically, so an interruption never leaves a contact partially deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelflife.functions.logic import translate
from shelflife.operators.links import ROW_KEY, find_owned_rows
from shelflife.plans.removal import read_logged_counts, preview, remove
from shelflife.plans.row_archive import archiving
from shelflife.rules.cascades import Cascade
from shelflife.session import materialize
from shelflife.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


class CascadeRun:
    """A named cascading delete and its ``ledger`` of rows to delete.

    ``select_contacts`` is called only on the first attempt. It returns either the contacts to
    delete or their full ledger, if the caller has already computed it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        cascade: Cascade,
        select_contacts: Callable[[], DataFrame],
        confirm: bool,
    ) -> None:
        self.warehouse = warehouse
        self.name = name
        self.cascade = cascade
        self.confirm = confirm
        self._restarted = warehouse.has(name)
        if self._restarted:
            logger.info("%s: going on from the stored ledger", name)
            self.ledger = warehouse.table(name)
        else:
            with warehouse.change(confirm) as txn:
                selected_df = select_contacts()
                persist = partial(txn.append, name)
                if set(ROW_KEY) <= set(selected_df.columns):
                    self.ledger = persist(selected_df)
                else:
                    self.ledger = find_owned_rows(
                        warehouse, selected_df, cascade.links, persist
                    )

    def unfinished(self, names: Sequence[str], suffix: str = "") -> list[str]:
        """Return the given tables still pending for the run, or for its phase ``suffix``."""
        return [
            name
            for name in names
            if not self.warehouse.is_done(f"{self.name}{suffix}/{name}")
        ]

    def rows_left(self, names: Sequence[str], condition: Column) -> DataFrame:
        """Return the ledger rows matching ``condition``, excluding any already deleted."""
        remaining_df = self.ledger.filter(condition & col("table_name").isin(*names))
        if not self._restarted:
            return remaining_df
        remaining_df = remaining_df.join(self.warehouse.row_ids(names), ROW_KEY)
        return materialize(remaining_df) if self.confirm else remaining_df

    def remove(
        self,
        names: Sequence[str] | None = None,
        *,
        phase: tuple[str, Column] | None = None,
        check: Callable[[Transaction], None] | None = None,
        archive: bool = False,
    ) -> DataFrame:
        """Delete the ledger's rows from the given tables (default: all) and return the counts.

        Completed tables are skipped. ``phase`` is a (name, filter) pair selecting a subset of the
        ledger to delete and log separately. ``check`` validates the written tables and may abort
        the transaction. With ``archive``, full rows are archived first so contacts can be restored.
        """
        names = names or self.cascade.tables
        suffix, condition = (f"_{phase[0]}", phase[1]) if phase else ("", lit(True))
        if pending := self.unfinished(names, suffix):
            rows = self.rows_left(pending, condition)
            if not self.confirm:
                return preview(self.warehouse, rows, pending)
            with self.warehouse.change() as txn:
                with (
                    archiving(txn, "contact", rows, self.cascade)
                    if archive
                    else nullcontext()
                ):
                    remove(txn, self.name + suffix, rows, pending, self.cascade.step_of)
                if check:
                    check(txn)
                for name in pending:
                    txn.finish(f"{self.name}{suffix}/{name}")
        counts = read_logged_counts(self.warehouse, self.name + suffix)
        return counts.filter(col("table_name").isin(*names))

    def with_steps(self, counts: DataFrame, step_col: str) -> DataFrame:
        """Prepend a column holding each table's step number in the cascade."""
        return counts.select(
            translate("table_name", self.cascade.step_of).alias(step_col), "*"
        )
