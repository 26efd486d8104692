"""Tiered retention for invoice lines: live, archived (partitioned by year) and deleted.

The archive is a regular table. Deletes from it are subject to the deletion limit and backup, are
logged by id, and rewrite only the affected year partitions.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import flag_matches
from shelflife.plans.invoices import line_aggregates
from shelflife.plans.removal import to_ledger, remove, remove_where, build_run_name
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import invoices as rule
from shelflife.rules.invoices import LINES_TABLE
from shelflife.session import materialize
from shelflife.sources.layout import PARTITION_COLUMN, PartitionLayout
from shelflife.sources.schemas import LINE_ARCHIVE
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Transaction, Warehouse

_ARCHIVE_LAYOUT = PartitionLayout(LINE_ARCHIVE)


def _read_archive(tables: Tables) -> DataFrame:
    return tables.table_or_empty(
        LINE_ARCHIVE, tables.table(LINES_TABLE).schema.toNullable().toDDL()
    )


def _line_year() -> Column:
    return F.year(rule.line_date()).alias("line_year")


def _build_partitioned_ledger(
    lines_df: DataFrame, table: str, *columns: str
) -> DataFrame:
    return to_ledger(
        lines_df.withColumn(PARTITION_COLUMN, _ARCHIVE_LAYOUT.part_of()),
        table,
        PARTITION_COLUMN,
        *columns,
    )


def _guard_deletions(txn: Transaction, ledger: DataFrame) -> AbstractContextManager:
    """Run the guard on the ledger. Lines moved to the archive do not count toward the limit."""
    if not txn.confirmed:
        return nullcontext()
    affected_tables = collect_scalar(ledger, collect_set("table_name"))
    fallback_table = LINE_ARCHIVE if txn.has(LINE_ARCHIVE) else LINES_TABLE
    return txn.warehouse.admitted(ledger, affected_tables or [fallback_table])


def _purge_expired_archive_lines(
    txn: Transaction, ledger: DataFrame, policy: Policy
) -> None:
    if txn.has(LINE_ARCHIVE):
        run_name = build_run_name(
            "archive_expiry", policy.horizon(policy.invoice_archive_years)
        )
        remove(txn, run_name, ledger, [LINE_ARCHIVE])


def _merge_into_archive(txn: Transaction, lines_df: DataFrame) -> None:
    """Merge lines into the archive, rewriting only the affected year partitions."""
    if not txn.confirmed:
        txn.append(LINE_ARCHIVE, lines_df)
        return
    if not txn.has(LINE_ARCHIVE):
        txn.replace(LINE_ARCHIVE, _read_archive(txn))
    line_count, years = lines_df.agg(
        count("*"), collect_set(_ARCHIVE_LAYOUT.part_of())
    ).first()
    if not line_count:
        return

    def merge_lines(archived_df: DataFrame) -> DataFrame:
        merged_df = archived_df.unionByName(lines_df).withColumn(
            PARTITION_COLUMN, _ARCHIVE_LAYOUT.part_of()
        )
        return merged_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def require_archived_exactly_once(written_df: DataFrame) -> None:
        ids_df = lines_df.select("invoice_detail_id", lit(0).alias("stored"))
        ids_df = ids_df.union(written_df.select("invoice_detail_id", lit(1)))
        id_counts = ids_df.groupBy("invoice_detail_id").agg(
            F.sum("stored").alias("copies")
        )
        txn.require_none(
            id_counts.filter("copies <> 1"), "a line is not archived exactly once"
        )

    expected_df = txn.table(LINE_ARCHIVE).unionByName(lines_df)
    txn.rewrite(_ARCHIVE_LAYOUT, years, merge_lines, require_archived_exactly_once)
    txn.require_size(LINE_ARCHIVE, expected_df)


def _remove_from_live_table(txn: Transaction, policy: Policy) -> None:
    run_name = build_run_name("line_tiers", policy.horizon(policy.invoice_live_years))
    remove_where(
        txn, run_name, [LINES_TABLE], rule.line_retention_tier(policy) != "keep"
    )


def tier_lines(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Keep recent lines live, archive older lines by year and delete expired lines.

    Lines archived by an earlier run are deleted from the archive once they expire.
    """
    lines_df = warehouse.table(LINES_TABLE)
    tier = rule.line_retention_tier(policy)
    source_dfs = {LINES_TABLE: lines_df, LINE_ARCHIVE: _read_archive(warehouse)}
    expired_dfs = {name: df.filter(tier == "delete") for name, df in source_dfs.items()}
    ledger = union_all(
        _build_partitioned_ledger(df, name) for name, df in expired_dfs.items()
    )
    with warehouse.change(confirm) as txn, _guard_deletions(txn, ledger):
        _purge_expired_archive_lines(txn, ledger, policy)
        _merge_into_archive(txn, lines_df.filter(tier == "archive"))
        _remove_from_live_table(txn, policy)
    tier_dfs = {
        "keep": txn.table(LINES_TABLE),
        "archive": txn.table(LINE_ARCHIVE),
        "delete": union_all(expired_dfs.values()),
    }
    return (
        union_all(df.withColumn("tier", lit(name)) for name, df in tier_dfs.items())
        .groupBy("tier", _line_year())
        .agg(*line_aggregates())
    )


def roll_archive(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Archive lines past the live period and delete expired lines not under legal hold.

    If deletions would exceed the policy's maximum percentage of the current archive, nothing
    changes and the status is ``REFUSED``. A live line that is already past the archive period
    counts as both moved and deleted. Both tables are committed atomically, so the job is safe to
    interrupt or rerun. Returns the counts for each year that has lines.
    """
    lines_df = warehouse.table(LINES_TABLE)
    archive_df = _read_archive(warehouse)
    tier = rule.line_retention_tier(policy)
    candidates_df = union_all(
        _build_partitioned_ledger(df.filter(tier == "delete"), name, "invoice_id")
        for name, df in {LINES_TABLE: lines_df, LINE_ARCHIVE: archive_df}.items()
    )
    expired_df = materialize(
        flag_matches(candidates_df, rule.get_held_invoices(warehouse), "held")
    )
    to_delete_df = expired_df.filter("NOT held")
    to_move_df = lines_df.filter(tier != "keep")
    year = col(PARTITION_COLUMN).cast("int").alias("line_year")
    held_df = expired_df.filter("held").select(year)
    if to_delete_df.count() * 100 > archive_df.count() * policy.max_deletion_percent:
        empty_df = held_df.filter(lit(False))
        return _summarize_by_year(warehouse, empty_df, empty_df, held_df, "REFUSED")

    expired_live_ids = to_delete_df.filter(col("table_name") == LINES_TABLE).selectExpr(
        "row_id AS invoice_detail_id"
    )
    with warehouse.change(confirm) as txn, _guard_deletions(txn, to_delete_df):
        _purge_expired_archive_lines(txn, to_delete_df, policy)
        _merge_into_archive(
            txn, to_move_df.join(expired_live_ids, "invoice_detail_id", "left_anti")
        )
        _remove_from_live_table(txn, policy)
    return _summarize_by_year(
        txn,
        to_move_df.select(_line_year()),
        to_delete_df.select(year),
        held_df,
        "APPLIED",
    )


def _summarize_by_year(
    tables: Tables,
    moved_df: DataFrame,
    deleted_df: DataFrame,
    held_df: DataFrame,
    status: str,
) -> DataFrame:
    metric_dfs = {
        "lines_moved": moved_df,
        "lines_deleted": deleted_df,
        "lines_held": held_df,
        "live_lines": tables.table(LINES_TABLE).select(_line_year()),
        "archived_lines": _read_archive(tables).select(_line_year()),
    }
    return (
        union_all(df.withColumn("figure", lit(name)) for name, df in metric_dfs.items())
        .groupBy("line_year")
        .agg(*(count_if(col("figure") == name).alias(name) for name in metric_dfs))
        .withColumn("status", lit(status))
    )
