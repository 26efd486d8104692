"""Archive and restore the full rows removed by a contact or invoice cascade delete.

There is one archive table per physical table. It stores each deleted ``row`` as a struct, with its
table name, its owner's id and its ``depth`` below that owner, so a restore needs no other input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    max_by,
    struct,
    when,
)

from shelflife.errors import InputError, VerificationError
from shelflife.functions.logic import translate
from shelflife.functions.measures import row_hash
from shelflife.operators.frames import create_local_df, union_all
from shelflife.operators.joins import matched
from shelflife.operators.links import ROW_KEY, group_links_by_level
from shelflife.plans.removal import add_to_trail
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.accounts import moved_out_before
from shelflife.rules.cascades import Cascade
from shelflife.session import parallel_map, materialize, run_concurrently
from shelflife.sources.schemas import TABLE_SCHEMAS, group_by_physical_table
from shelflife.sources.tables import with_row_identifiers
from shelflife.sources.warehouse import Transaction, Warehouse


def _find_mismatched_rows(
    actual_df: DataFrame, expected_df: DataFrame, home: str
) -> DataFrame:
    """Return the keys of rows whose values or occurrence counts differ between two DataFrames."""
    content_hash = row_hash(expected_df.schema).alias("content")
    signed_df = union_all(
        with_row_identifiers(df, home).select(
            *ROW_KEY, content_hash, lit(sign).alias("surplus")
        )
        for sign, df in ((1, actual_df), (-1, expected_df))
    )
    count_diff_df = signed_df.groupBy(*ROW_KEY, "content").agg(
        F.sum("surplus").alias("surplus")
    )
    return count_diff_df.filter("surplus <> 0").drop("content")


def compare_with_live_rows(
    warehouse: Warehouse, entries: DataFrame, home: str
) -> DataFrame:
    """Compare each entry's ``row`` with the live table and add a ``state`` column.

    The state is ``missing`` (no live row), ``live`` (identical) or ``taken`` (id conflict).
    """
    live_row = struct(*entries.select("row.*").columns).alias("live_row")
    live_df = warehouse.labelled(home).join(entries, ROW_KEY, "left_semi")
    state = (
        when(col("live_row").isNull(), "missing")
        .when(col("live_row").eqNullSafe(col("row")), "live")
        .otherwise("taken")
    )
    joined_df = entries.join(live_df.select(*ROW_KEY, live_row), ROW_KEY, "left")
    return materialize(joined_df.withColumn("state", state).drop("live_row"))


def insert_rows(change: Transaction, home: str, entries: DataFrame) -> None:
    """Append each entry's ``row`` to a table, aborting if the written rows do not match."""
    rows_df = entries.select("row.*")
    mismatched_df = _find_mismatched_rows(change.append(home, rows_df), rows_df, home)
    change.require_none(
        mismatched_df, "the restored rows differ from the archived ones"
    )


@dataclass(frozen=True)
class RowArchive:
    """Archive of cascade-deleted rows for one ``owner`` type, ``contact`` or ``invoice``."""

    warehouse: Warehouse
    owner: str = "contact"

    @property
    def owner_id(self) -> str:
        return f"{self.owner}_id"

    @property
    def homes(self) -> list[str]:
        """Names of the physical tables that have an archive."""
        physical_tables = [
            table for table in TABLE_SCHEMAS if self.warehouse.has(self._table(table))
        ]
        if not physical_tables:
            raise InputError(
                f"no purge has archived any {self.owner}; that takes --archive"
            )
        return physical_tables

    def _table(self, home: str) -> str:
        return f"{self.owner}_archive_{home}"

    def entries(self, home: str) -> DataFrame:
        """Return the archive of one physical table. A row deleted twice appears twice."""
        return self.warehouse.table(self._table(home))

    def keep(self, change: Transaction, ledger: DataFrame, cascade: Cascade) -> None:
        """Archive a ledger's rows, aborting the transaction if the written rows do not match."""
        depth_by_table = {self.owner: 0}
        for depth, links in enumerate(
            group_links_by_level(self.owner, cascade.links), 1
        ):
            depth_by_table |= {
                child: depth for link in links for child in link.children
            }
        row_owners_df = ledger.select(*ROW_KEY, self.owner_id)
        metadata_cols = {
            "depth": translate("table_name", depth_by_table),
            "archived_at": current_timestamp(),
        }

        def archive_table(home: str) -> None:
            row_struct = struct(*self.warehouse.table(home).columns).alias("row")
            rows_df = self.warehouse.labelled(
                *group_by_physical_table(cascade.tables)[home]
            ).select(*ROW_KEY, row_struct)
            to_delete_df = rows_df.join(row_owners_df, ROW_KEY)
            archived_df = change.append(
                self._table(home), to_delete_df.withColumns(metadata_cols)
            )
            mismatched_df = _find_mismatched_rows(
                archived_df.select("row.*"), to_delete_df.select("row.*"), home
            )
            change.require_none(
                mismatched_df, "the archive differs from the rows that are to go"
            )

        parallel_map(
            change.spark, archive_table, group_by_physical_table(cascade.tables)
        )

    def restore(self, owners_df: DataFrame, confirm: bool) -> DataFrame:
        """Restore the given owners' archived rows; return archived and restored counts per table.

        Each depth is committed separately, parents first, so readers never see a child without its
        parent. Rows that are already live are skipped, so the restore is idempotent and resumable.
        They must equal their archived copies; otherwise another row has reused the id and nothing
        is restored. Rows are appended as new files, so no other live row is rewritten.
        """
        spark = self.warehouse.spark
        physical_tables = self.homes
        candidates = dict(
            zip(
                physical_tables,
                parallel_map(spark, partial(self._due, owners_df), physical_tables),
            )
        )
        states_df = union_all(df.drop("row") for df in candidates.values())
        if conflict := states_df.filter("state = 'taken'").first():
            raise VerificationError(
                f"{conflict.table_name} {conflict.row_id} is now another row"
            )
        levels_df = (
            states_df.filter("state = 'missing'")
            .groupBy("depth")
            .agg(collect_set("table_name"))
        )
        for depth, table_names in sorted(levels_df.collect()) if confirm else ():
            is_missing_at_depth = (col("state") == "missing") & (col("depth") == depth)
            run_name = f"restored_{self.owner}s"
            level_df = states_df.filter(is_missing_at_depth)
            with self.warehouse.change() as txn:
                insert = partial(insert_rows, txn)
                run_concurrently(
                    spark,
                    partial(add_to_trail, txn, run_name, level_df, restored=True),
                    *(
                        partial(
                            insert, table, candidates[table].filter(is_missing_at_depth)
                        )
                        for table in group_by_physical_table(table_names)
                    ),
                )
        return states_df.groupBy("table_name").agg(
            count("*").alias("rows_archived"),
            count_if(col("state") == "missing").alias("rows_restored"),
        )

    def _due(self, owners_df: DataFrame, home: str) -> DataFrame:
        """Return the latest archived version of each of the owners' rows, with its ``state``."""
        latest_aggs = (
            max_by(name, "archived_at").alias(name) for name in ("depth", "row")
        )
        owner_entries_df = matched(self.entries(home), owners_df.select(self.owner_id))
        latest_df = materialize(owner_entries_df.groupBy(*ROW_KEY).agg(*latest_aggs))
        return compare_with_live_rows(self.warehouse, latest_df, home)

    def restored(self, home: str) -> DataFrame:
        """Return each live ``row`` of a physical table that is also archived, with its owner id."""
        owners_df = (
            self.entries(home)
            .groupBy(*ROW_KEY)
            .agg(max_by(self.owner_id, "archived_at"))
        )
        row_struct = struct(*self.warehouse.table(home).columns).alias("row")
        live_df = self.warehouse.labelled(home).select(*ROW_KEY, row_struct)
        return live_df.join(owners_df.toDF(*ROW_KEY, self.owner_id), ROW_KEY)


@contextmanager
def archiving(
    change: Transaction, owner: str, ledger: DataFrame, cascade: Cascade
) -> Iterator[None]:
    """Run the deletion guard and archive a ledger's rows before the block that deletes them."""
    if not change.confirmed:
        yield
        return
    with change.warehouse.admitted(ledger, cascade.tables):
        RowArchive(change.warehouse, owner).keep(change, ledger, cascade)
        yield


def restore_contacts(
    warehouse: Warehouse, contact_ids: Sequence[int], *, confirm: bool = False
) -> DataFrame:
    """Restore purged contacts and their dependent rows from the archive."""
    owners_df = create_local_df(warehouse.spark, zip(contact_ids), "contact_id bigint")
    return RowArchive(warehouse).restore(owners_df, confirm)


def restore_invoices(
    warehouse: Warehouse, invoice_ids: Sequence[int], *, confirm: bool = False
) -> DataFrame:
    """Restore expired invoices and their dependent rows from the archive."""
    owners_df = create_local_df(warehouse.spark, zip(invoice_ids), "invoice_id bigint")
    return RowArchive(warehouse, "invoice").restore(owners_df, confirm)


def restore_current_residents(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Restore each archived account with a tenancy not known to have ended before the cutoff."""
    archive = RowArchive(warehouse)
    tenancies_df = archive.entries("tenant").select("contact_id", "row.to_date")
    return archive.restore(
        tenancies_df.filter(~moved_out_before(policy.account_horizon)), confirm
    )
