"""The final step of every purge: write the retained rows, verify them and log the deletion."""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    localtimestamp,
    when,
)

from shelflife.errors import LimitExceeded, VerificationError
from shelflife.functions.logic import holds
from shelflife.functions.measures import exceeds_percent
from shelflife.operators.frames import create_local_df, union_all
from shelflife.operators.links import ROW_KEY
from shelflife.policy import Policy
from shelflife.session import run_concurrently
from shelflife.sources.layout import PARTITION_COLUMN, PartitionLayout
from shelflife.sources.schemas import group_by_physical_table, id_column
from shelflife.sources.tables import Tables, with_row_identifiers
from shelflife.sources.warehouse import Transaction

logger = logging.getLogger(__name__)

PURGE_LOG = "purge_log"
_LOG_SCHEMA = """run string, table_name string, step bigint, rows_deleted bigint,
    rows_before bigint, rows_retained bigint, execution_time_ms bigint,
    finished_at timestamp_ntz"""
AUDIT_TRAIL = "row_trail"
_AUDIT_TRAIL_SCHEMA = "row_id bigint, table_name string, run string, restored boolean"
COUNT_COLUMNS = ("table_name", "rows_deleted", "rows_retained")

# Ledgers of up to this many rows (about 10 MB) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 250_000


def build_run_name(job: str, horizon: datetime) -> str:
    """Build a run name that is stable across restarts but differs for each retention horizon."""
    return f"{job}_{horizon:%Y%m%dT%H%M%S}"


def to_ledger(rows: DataFrame, table: str, *columns: str) -> DataFrame:
    """Convert one table's rows to a ledger of ``table_name``, ``row_id`` and ``columns``."""
    row_id = col(id_column(table)).alias("row_id")
    return rows.select(lit(table).alias("table_name"), row_id, *columns)


def preview(tables: Tables, ledger: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count the rows that applying a ledger would delete and retain per table, including zeros."""
    deleted_counts_df = ledger.groupBy("table_name").agg(
        count("*").alias("rows_deleted")
    )
    return (
        tables.row_counts(names)
        .join(deleted_counts_df, "table_name", "left")
        .fillna(0, ["rows_deleted"])
        .withColumn("rows_retained", col("row_count") - col("rows_deleted"))
        .select(*COUNT_COLUMNS)
    )


def enforce_deletion_limit(counts_df: DataFrame, policy: Policy) -> None:
    """Raise ``LimitExceeded`` if a previewed purge exceeds the policy's limit for any table."""
    deleted = col("rows_deleted")
    exceeds_limit = exceeds_percent(
        deleted, deleted + col("rows_retained"), policy.max_deletion_percent
    )
    if (violation := counts_df.filter(exceeds_limit).first()) is not None:
        raise LimitExceeded(
            f"{violation.rows_deleted} rows of {violation.table_name} would go and"
            f" {violation.rows_retained} stay, which is over {policy.max_deletion_percent} percent"
        )


def remove(
    change: Transaction,
    run: str,
    ledger: DataFrame,
    names: Sequence[str],
    steps: Mapping[str, int] | None = None,
) -> DataFrame:
    """Delete a materialized ledger's rows from the named tables; return the counts per name.

    Only partitions with deletions are rewritten, each once. The purge log gets one row per name
    with its counts and its number in ``steps``, and the audit trail gets every id. Logical tables
    in the same physical table share one write, whose duration is logged once, for the first of them
    with deletions. If a row's partition cannot be derived from its id, the ledger must supply it in
    ``PARTITION_COLUMN``.
    """
    columns = (
        [*ROW_KEY, PARTITION_COLUMN] if PARTITION_COLUMN in ledger.columns else ROW_KEY
    )
    ledger = ledger.filter(col("table_name").isin(*names)).select(*columns)
    return _DeletionSpec(change, run, names, steps or {}, ledger).apply()


def remove_where(
    change: Transaction, run: str, names: Sequence[str], condition: Column
) -> DataFrame:
    """Like :func:`remove`, but delete by a row-level predicate within one physical table."""
    condition = holds(condition) & col("table_name").isin(*names)
    ledger = change.warehouse.labelled(*names).filter(condition)
    return _DeletionSpec(change, run, names, {}, ledger, condition).apply()


def purge_log(tables: Tables) -> DataFrame:
    """Return the log of how many rows each purge deleted from each table, and when."""
    return tables.table_or_empty(PURGE_LOG, _LOG_SCHEMA)


def read_logged_counts(tables: Tables, run: str) -> DataFrame:
    """Return the counts logged by a completed run."""
    return purge_log(tables).filter(col("run") == run).select(*COUNT_COLUMNS)


def row_trail(tables: Tables) -> DataFrame:
    """Return the audit trail of every row that a run has deleted or restored."""
    return tables.table_or_empty(AUDIT_TRAIL, _AUDIT_TRAIL_SCHEMA)


def add_to_trail(
    change: Transaction, run: str, ledger: DataFrame, *, restored: bool = False
) -> None:
    """Record a ledger's rows in the audit trail as deleted or restored."""
    audit_columns = {"run": lit(run), "restored": lit(restored)}
    change.append(AUDIT_TRAIL, ledger.select(*ROW_KEY).withColumns(audit_columns))


def _exclude_ledger_rows(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``ROW_KEY`` is not in the ledger, keeping adjacent ids in one task.

    An anti join would hash-partition the rows, so every task would write a file to every table
    partition. Instead, one shuffle range-partitions the rows and the ledger together by id.
    Adaptive execution sizes the ranges by bytes, and each overlaps only a few table partitions.
    """
    tombstones_df = ledger.select(*ROW_KEY, lit(True).alias("_goes"))
    partitioned_df = union_all([rows, tombstones_df]).repartitionByRange(
        "table_name", "row_id"
    )
    flagged_df = partitioned_df.withColumn(
        "_goes", F.max("_goes").over(Window.partitionBy(*ROW_KEY))
    )
    return flagged_df.filter("_goes IS NULL").drop("_goes")


@dataclass(frozen=True)
class _DeletionSpec:
    """A deletion of the rows in ``ledger``. An equivalent ``condition``, if set, avoids the join."""

    change: Transaction
    run: str
    names: Sequence[str]
    steps: Mapping[str, int]
    ledger: DataFrame
    condition: Column | None = None

    def apply(self) -> DataFrame:
        warehouse = self.change.warehouse
        physical_tables = group_by_physical_table(self.names)
        if not self.change.confirmed:
            for table in physical_tables:
                retained_df = warehouse.labelled(table).join(
                    self.ledger, ROW_KEY, "left_anti"
                )
                self.change.replace(table, retained_df.drop(*ROW_KEY))
            return preview(warehouse, self.ledger, self.names)
        warehouse.admit(self.ledger, self.names)
        deletions, layouts, *row_counts = run_concurrently(
            warehouse.spark,
            self._losses().collect,
            self._layouts,
            *(partial(self.change.row_totals, table) for table in physical_tables),
        )
        deletions, before = {row.table_name: row for row in deletions}, dict(
            zip(physical_tables, row_counts)
        )
        affected_tables = group_by_physical_table(
            name for name in self.names if name in deletions
        )
        writes = [
            partial(
                self._rewrite,
                layouts[table],
                _TableDeletionStats([deletions[n] for n in names]),
                before[table],
            )
            for table, names in affected_tables.items()
        ]
        if deletions:
            writes.append(partial(add_to_trail, self.change, self.run, self.ledger))
        write_results = run_concurrently(warehouse.spark, *writes)
        durations_ms = {
            names[0]: elapsed
            for names, elapsed in zip(affected_tables.values(), write_results)
        }
        return self._log(sum(row_counts, Counter()), deletions, durations_ms).select(
            *COUNT_COLUMNS
        )

    def _layouts(self) -> dict[str, PartitionLayout]:
        warehouse = self.change.warehouse
        return {
            table: warehouse.layout(table)
            or PartitionLayout.fitting(table, warehouse.table(table))
            for table in group_by_physical_table(self.names)
        }

    def _losses(self) -> DataFrame:
        """Summarize the ledger per table name: row count, min and max id, and affected partitions."""
        partition = lit(None).cast("string")
        for table, names in group_by_physical_table(self.names).items():
            if layout := self.change.warehouse.layout(table):
                table_partition = layout.part_of("table_name", "row_id")
                partition = when(
                    col("table_name").isin(names), table_partition
                ).otherwise(partition)
        return self.ledger.groupBy("table_name").agg(
            count("*").alias("rows"),
            F.min("row_id").alias("lowest"),
            F.max("row_id").alias("highest"),
            collect_set(
                PARTITION_COLUMN
                if PARTITION_COLUMN in self.ledger.columns
                else partition
            ).alias("parts"),
        )

    def _rewrite(
        self, layout: PartitionLayout, stats: _TableDeletionStats, before: Counter[str]
    ) -> int:
        """Rewrite a physical table without the ledger's rows and verify it; return the elapsed ms."""
        start_time = time.monotonic()
        table = layout.table
        warehouse = self.change.warehouse
        is_large_and_unpartitioned = (
            before.total() > BROADCAST_ROWS and not warehouse.layout(table)
        )
        is_scattered = is_large_and_unpartitioned and layout.is_scattered(
            warehouse.table(table)
        )

        def get_retained_rows(rows: DataFrame) -> DataFrame:
            return self._retained(
                with_row_identifiers(rows, table), stats, is_scattered
            ).drop(*ROW_KEY)

        def verify_rows_deleted(written_df: DataFrame) -> None:
            in_range_df = with_row_identifiers(written_df, table).filter(stats.span)
            if self.condition is None:
                undeleted_df = in_range_df.join(self._ledger_within(stats), ROW_KEY)
            else:
                undeleted_df = in_range_df.filter(self.condition)
            self.change.require_none(
                undeleted_df.select(*ROW_KEY), "a row that was to go is left"
            )

        self.change.rewrite(layout, stats.parts, get_retained_rows, verify_rows_deleted)
        after = self.change.row_totals(table)
        if before != after + stats.rows:
            raise VerificationError(
                f"{table} has {dict(after)} rows, not its input less the ledger"
            )
        logger.info("%s: wrote the retained rows of %s", self.run, table)
        return round(1000 * (time.monotonic() - start_time))

    def _ledger_within(self, stats: _TableDeletionStats) -> DataFrame:
        ledger = self.ledger.filter(stats.span)
        return broadcast(ledger) if stats.is_small else ledger

    def _retained(
        self, rows: DataFrame, stats: _TableDeletionStats, is_scattered: bool
    ) -> DataFrame:
        if is_scattered:
            return _exclude_ledger_rows(rows, self.ledger.filter(stats.span))
        if self.condition is not None:
            return rows.filter(~self.condition)
        if stats.is_small:
            return rows.join(self._ledger_within(stats), ROW_KEY, "left_anti")
        # Ids increase over time, so many rows fall outside the deleted id range and skip the shuffle.
        retained_in_range_df = _exclude_ledger_rows(
            rows.filter(stats.span), self._ledger_within(stats)
        )
        return rows.filter(~stats.span).unionByName(retained_in_range_df)

    def _log(
        self,
        before: Counter[str],
        deletions: Mapping[str, Row],
        durations_ms: Mapping[str, int],
    ) -> DataFrame:
        def build_log_entry(name: str) -> tuple:
            deleted = deletions[name].rows if name in deletions else 0
            counts = deleted, before[name], before[name] - deleted
            return (
                self.run,
                name,
                self.steps.get(name, 1),
                *counts,
                durations_ms.get(name, 0),
                None,
            )

        log_df = create_local_df(
            self.change.spark, map(build_log_entry, self.names), _LOG_SCHEMA
        )
        timestamped_df = log_df.withColumn("finished_at", localtimestamp())
        self.change.append(PURGE_LOG, timestamped_df.coalesce(1))
        return log_df


class _TableDeletionStats:
    """Deletion statistics for one physical table, combined from its logical tables' summaries."""

    def __init__(self, names: Sequence[Row]) -> None:
        self.rows = Counter({summary.table_name: summary.rows for summary in names})
        self.is_small = self.rows.total() <= BROADCAST_ROWS
        self.parts = {partition for summary in names for partition in summary.parts}
        id_bounds = min(summary.lowest for summary in names), max(
            summary.highest for summary in names
        )
        # A predicate that covers all rows to delete and can be pushed down to the scan.
        is_affected_table = col("table_name").isin(
            [summary.table_name for summary in names]
        )
        self.span = is_affected_table & col("row_id").between(*id_bounds)
