"""Row-level audits of purge results, independent of the job that ran the purge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, collect_set, lit, when

from shelflife.functions.measures import sum_if
from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.links import ROW_KEY
from shelflife.operators.reconcile import Reconciliation
from shelflife.plans.backup import PURGED_TABLES
from shelflife.plans.removal import purge_log, row_trail
from shelflife.session import materialize
from shelflife.sources.schemas import (
    POST_TRIAL_TABLE_NAMES,
    TRIAL_AUDIT_TRAIL,
    group_by_physical_table,
)
from shelflife.sources.tables import TableOverlay, Tables
from shelflife.sources.warehouse import Warehouse

FINDINGS_TABLE = "purge_findings"


def store_findings(
    warehouse: Warehouse,
    before: Tables,
    after: Tables,
    audit_trail_df: DataFrame,
    names: Sequence[str],
    *,
    confirm: bool = False,
) -> DataFrame:
    """Reconcile a purge's before and after snapshots with its audit trail and save the findings."""
    findings_df = Reconciliation(before, after, audit_trail_df, names).findings()
    with warehouse.change(confirm) as txn:
        return txn.replace(FINDINGS_TABLE, findings_df)


def audit_trial(warehouse: Warehouse, *, confirm: bool = False) -> DataFrame:
    """Report the discrepancies in the export's trial purge.

    Covers rows that were deleted but not logged, logged but not deleted, added, duplicated or
    changed. The export must contain the ``_after`` copies and ``purge_trail``. The audited tables
    are not modified.
    """
    export = warehouse.export
    after = TableOverlay(
        export,
        {
            name: export.table(copy_name)
            for name, copy_name in POST_TRIAL_TABLE_NAMES.items()
        },
    )
    audit_trail_df = export.table(TRIAL_AUDIT_TRAIL)
    return store_findings(
        warehouse,
        export,
        after,
        audit_trail_df,
        list(POST_TRIAL_TABLE_NAMES),
        confirm=confirm,
    )


def _reconcile_with_export(
    warehouse: Warehouse, names: Sequence[str] | None
) -> Reconciliation:
    """Reconcile the warehouse with its export. A row is logged if its deletes outnumber restores."""
    if names is None:
        logged_tables = collect_scalar(purge_log(warehouse), collect_set("table_name"))
        names = list(
            filter(
                warehouse.export.has,
                group_by_physical_table([*PURGED_TABLES, *logged_tables]),
            )
        )
    net_deletes = F.sum(when(col("restored"), -1).otherwise(1)).alias("balance")
    deleted_df = (
        row_trail(warehouse).groupBy(*ROW_KEY).agg(net_deletes).filter("balance > 0")
    )
    return Reconciliation(warehouse.export, warehouse, materialize(deleted_df), names)


def audit_findings(
    warehouse: Warehouse, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the differences between the warehouse and its export that the log does not explain."""
    return _reconcile_with_export(warehouse, names).findings()


def audit_purges(warehouse: Warehouse, names: Sequence[str] | None = None) -> DataFrame:
    """Compare tables with their exported copies by id, before those copies are discarded.

    A physical or logical table has ``passed`` if exactly the logged rows were deleted (excluding
    restored rows) and no other row was lost, added, duplicated or changed. ``audit-findings`` lists
    the offending rows. By default, audits the main tables and all other tables in the purge log.
    """
    reconciliation = _reconcile_with_export(warehouse, names)
    exported_df = warehouse.export.row_ids(reconciliation.names).withColumn(
        "finding", lit("exported")
    )
    logged_df = reconciliation.trail.withColumn("finding", lit("logged"))
    counts_df = (
        union_all([exported_df, logged_df, reconciliation.findings()])
        .groupBy("table_name", "finding")
        .count()
    )

    def count_findings(*findings: str) -> Column:
        return sum_if(col("finding").isin(*findings), "count")

    deleted_count = count_findings("logged", "unlogged_loss") - count_findings(
        "logged_survivor", "unknown_logged"
    )
    return (
        counts_df.groupBy("table_name")
        .agg(
            count_findings("exported").alias("rows_exported"),
            count_findings("changed").alias("rows_changed"),
            count_findings("added", "repeated").alias("rows_added"),
            deleted_count.alias("rows_gone"),
            count_findings("logged").alias("rows_logged"),
            bool_and(col("finding").isin("exported", "logged")).alias("passed"),
        )
        .filter("rows_exported + rows_added > 0")
    )
