"""End-to-end runs of each job against a temporary warehouse.

A preview only counts rows. A rehearsal also writes, verifies and commits, so it shows what a job
will do to an export and how long it takes, without touching the live warehouse. Each rehearsal
takes a Spark session and the export folder; its output is deleted when the application exits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelflife.errors import LimitExceeded, VerificationError
from shelflife.functions.measures import total
from shelflife.operators.frames import union_all
from shelflife.operators.links import ROW_KEY
from shelflife.plans import (
    approved_plan,
    audit,
    backup,
    contacts,
    copy_table,
    cutoffs,
    execution,
    invoices,
    line_archive,
    loading,
    range_purge,
    readings,
    row_archive,
    side_tables,
    staging,
    storage,
    undo,
    units,
)
from shelflife.plans.safeguards import safeguards
from shelflife.policy import DEFAULT_POLICY
from shelflife.rules.cascades import ANY_CONTACT, INACTIVE_ACCOUNT
from shelflife.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from shelflife.sources.schemas import SIDE_RECORD, group_by_physical_table
from shelflife.sources.tables import Export
from shelflife.sources.warehouse import Warehouse
from shelflife.streaming.purge_logs import purge_progress

_RANGE_LOG = "range_log"


def _create_warehouse_with_cutoffs(
    spark: SparkSession, folder: str, *names: str
) -> tuple[Warehouse, str]:
    """Return a temporary warehouse and the path of a new cutoff report for the given tables."""
    warehouse = Warehouse.temporary(spark, folder)
    report_path = f"{warehouse.folder}/cutoff_report.json"
    cutoffs.save_cutoffs(warehouse, report_path, names=names)
    return warehouse, report_path


def _month_start(months_ago: int) -> date:
    as_of = DEFAULT_POLICY.as_of
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_ago, 12)
    return date(year, month + 1, 1)


def _require_clean_audit(warehouse: Warehouse, names: Sequence[str]) -> None:
    if finding := audit.audit_findings(warehouse, names).first():
        raise VerificationError(
            f"the restored tables differ from the export: {finding.asDict()}"
        )


def identify_cutoffs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find the reading and contact cutoffs, save the report and read it back."""
    report_path = f"{create_scratch_folder(spark, 'report')}/cutoff_report.json"
    return cutoffs.identify_cutoffs(Export(spark, folder), report_path)


def conservative_cutoff_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Review the cutoffs of all three rules with all exclusions applied."""
    return cutoffs.review_cutoffs(Warehouse.temporary(spark, folder), confirm=True)


def upsert_cutoff_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store last month's cutoffs, then upsert this month's for a different set of tables."""
    warehouse = Warehouse.temporary(spark, folder)
    last_month_policy = DEFAULT_POLICY.on(_month_start(1))
    cutoffs.update_cutoff_schedule(
        warehouse,
        last_month_policy,
        names=["reading", "contact", "invoice_detail"],
        confirm=True,
    )
    return cutoffs.update_cutoff_schedule(
        warehouse, names=["reading", "contact", "log"], confirm=True
    )


def dry_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the cutoffs, then count the rows that the reading and account purges would delete."""
    return execution.dry_run(*_create_warehouse_with_cutoffs(spark, folder, "reading"))


def execute_approved_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Save the dry-run plan, back up its tables, and execute it in logged batches."""
    warehouse, report_path = _create_warehouse_with_cutoffs(spark, folder, "reading")
    backup_folder = f"{warehouse.folder}/backup"
    run_concurrently(
        spark,
        partial(approved_plan.save_dry_run, warehouse, report_path),
        partial(
            backup.back_up,
            warehouse.export,
            backup_folder,
            list(group_by_physical_table(execution.PLANNED_TABLES)),
        ),
    )
    return approved_plan.execute_plan(
        warehouse, report_path, backup_folder=backup_folder, confirm=True
    )


def purge_all_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the cutoffs, execute all three phases and list the tables with deleted rows."""
    counts_df = execution.execute(
        *_create_warehouse_with_cutoffs(spark, folder, "reading", "contact"),
        confirm=True,
    )
    return counts_df.filter(col("rows_deleted") > 0).drop("rows_retained")


def full_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the cutoffs, preview the purge, take a verified backup and run the purge.

    If the purge exceeds the deletion limit, every row is retained and the status is ``REFUSED``.
    """
    warehouse = Warehouse.temporary(spark, folder)
    report_path = f"{warehouse.folder}/report.json"
    backup_folder = f"{warehouse.folder}/backup"
    try:
        counts_df = execution.full_cleanup(
            warehouse, report_path, backup_folder, confirm=True
        )
    except LimitExceeded:
        row_counts_df = warehouse.row_counts(["reading", *ANY_CONTACT.tables])
        return row_counts_df.selectExpr(
            "table_name",
            "0L AS rows_deleted",
            "row_count AS rows_retained",
            "'REFUSED' AS status",
        )
    return counts_df.withColumn("status", lit("APPLIED"))


def purge_readings_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Purge readings from the first id to the cutoff, using a separate log table."""
    warehouse, report_path = _create_warehouse_with_cutoffs(spark, folder, "reading")
    return range_purge.purge_by_range(
        warehouse, report_path, log_table=_RANGE_LOG, confirm=True
    )


def monitored_reading_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the range purge halfway and restart it, while a streaming query monitors its log.

    Each run reopens the warehouse, as a separate process would. When it stops, the purge logs and
    stores the remaining work and its estimated duration.
    """
    initial_warehouse, report_path = _create_warehouse_with_cutoffs(
        spark, folder, "reading"
    )
    monitor = purge_progress(_RANGE_LOG)
    for wave_options in ({"waves": 2, "stop_after": 1}, {}):
        warehouse = Warehouse(spark, initial_warehouse.folder, folder)
        range_purge.purge_by_range(
            warehouse, report_path, log_table=_RANGE_LOG, confirm=True, **wave_options
        )
        progress_df = monitor.catch_up(warehouse)
    return progress_df


def resume_reading_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the reading purge recorded in the export's log."""
    return range_purge.resume_purge(
        *_create_warehouse_with_cutoffs(spark, folder, "reading"), confirm=True
    )


def purge_readings_by_id_link(spark: SparkSession, folder: str) -> DataFrame:
    """Purge readings with an old ``reading_date`` whose id is not referenced in billing."""
    return readings.purge_by_id_link(
        *_create_warehouse_with_cutoffs(spark, folder, "reading"), confirm=True
    )


def monthly_reading_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the last four monthly cleanups, each on the result of the previous one."""
    warehouse = Warehouse.temporary(spark, folder)
    run_dates = [_month_start(months_ago) for months_ago in (3, 2, 1, 0)]
    with scratch_scope():
        due_df = materialize(
            readings.get_readings_due_for_cleanup(warehouse, run_dates)
        )
        for run_date in run_dates:
            readings.monthly_cleanup(warehouse, run_date, due=due_df, confirm=True)
    return warehouse.table(readings.CLEANUP_RUNS)


def archive_and_purge_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Move old unbilled readings to the archive."""
    return readings.archive_and_purge(Warehouse.temporary(spark, folder), confirm=True)


def restore_archived_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Archive readings, extend retention by a year, and restore twice to show idempotency."""
    warehouse = Warehouse.temporary(spark, folder)
    unlimited_policy = replace(DEFAULT_POLICY, max_deletion_percent=100)
    readings.archive_and_purge(warehouse, unlimited_policy, confirm=True)
    extended_policy = replace(
        DEFAULT_POLICY, reading_years=DEFAULT_POLICY.reading_years + 1
    )
    readings.restore_from_archive(warehouse, extended_policy, confirm=True)
    return readings.restore_from_archive(warehouse, extended_policy, confirm=True)


def stage_old_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stage old readings that were never billed."""
    return staging.stage_old_readings(Warehouse.temporary(spark, folder), confirm=True)


def stage_stale_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage former residents with no recent activity."""
    return staging.stage_stale_accounts(
        Warehouse.temporary(spark, folder), confirm=True
    )


def stage_closed_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Stage retired communities that are no longer in use."""
    return staging.stage_closed_communities(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_staged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete stale accounts from fourteen tables."""
    return contacts.purge_staged_accounts(
        Warehouse.temporary(spark, folder), confirm=True
    )


def restore_purged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and purge stale accounts, then restore those that may still be residents.

    The restore runs twice to show idempotency, and all tables are then audited by id against the
    export. Returns the live rows that are also archived.
    """
    warehouse = Warehouse.temporary(spark, folder)
    contacts.purge_staged_accounts(warehouse, archive=True, confirm=True)
    for _ in range(2):
        row_archive.restore_current_residents(warehouse, confirm=True)
    archive = row_archive.RowArchive(warehouse)
    _require_clean_audit(warehouse, archive.homes)
    extra_columns = {
        SIDE_RECORD: ["row.record_date", "row.body_text"],
        "invoice_detail": ["row.amount"],
    }
    return union_all(
        archive.restored(table).select(
            "table_name", "row_id", "contact_id", *extra_columns.get(table, ())
        )
        for table in archive.homes
    )


def undo_contact_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Execute all three phases, then roll back the contact phases from the backup.

    The readings stay purged, and all tables are audited by id against the export. Returns the
    removed, restored and live row counts for each table with deletions.
    """
    warehouse, report_path = _create_warehouse_with_cutoffs(
        spark, folder, "reading", "contact"
    )
    backup_folder = f"{warehouse.folder}/backup"
    with safeguards(
        warehouse, replace(DEFAULT_POLICY, max_deletion_percent=100), backup_folder
    ):
        purge_counts_df = execution.execute(warehouse, report_path, confirm=True)
    undo_counts_df = undo.undo_run(
        warehouse, "closed_contacts", backup_folder, confirm=True
    )
    _require_clean_audit(warehouse, execution.EXECUTED_TABLES)
    dfs_by_metric = {
        "rows_removed": purge_counts_df.selectExpr(
            "table_name", "rows_deleted AS row_count"
        ),
        "rows_restored": undo_counts_df.filter("outcome = 'restored'"),
        "rows_live": warehouse.row_counts(["reading", *ANY_CONTACT.tables]),
    }
    return (
        union_all(
            df.withColumnRenamed("row_count", metric)
            for metric, df in dfs_by_metric.items()
        )
        .groupBy("table_name")
        .agg(*(total(metric).alias(metric) for metric in dfs_by_metric))
        .filter("rows_removed > 0")
    )


def undo_for_current_residents(spark: SparkSession, folder: str) -> DataFrame:
    """Purge inactive accounts without archiving, then restore possible residents from the backup.

    The inactive account rule deletes an account even if it has an open tenancy. All tables are
    audited by id against the export. Returns the purged rows that are live again.
    """
    warehouse = Warehouse.temporary(spark, folder)
    names = INACTIVE_ACCOUNT.tables
    backup_folder = f"{warehouse.folder}/backup"
    run = "inactive_accounts"
    with safeguards(
        warehouse, replace(DEFAULT_POLICY, max_deletion_percent=100), backup_folder
    ):
        contacts.purge_inactive_accounts(warehouse, confirm=True)
    undo.undo_for_residents(warehouse, run, backup_folder, confirm=True)
    _require_clean_audit(warehouse, list(group_by_physical_table(names)))
    restored_df = undo.read_ledger_with_owners(warehouse, run, "contact_id").join(
        warehouse.row_ids(names), ROW_KEY
    )
    return restored_df.select("table_name", "row_id", "contact_id")


def purge_inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete inactive accounts from eight tables."""
    return contacts.purge_inactive_accounts(
        Warehouse.temporary(spark, folder), confirm=True
    )


def resume_account_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Resume the account purge recorded in the export's log."""
    return contacts.resume_account_purge(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_closed_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Delete closed communities with their details and links."""
    return contacts.purge_closed_communities(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_tenant_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Delete inactive residents with their details, mail and links."""
    return contacts.purge_tenant_contacts(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_contacts_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Delete closed contacts of any type, cascading through five levels of dependent rows."""
    return contacts.purge_contacts_by_level(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_community_units(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the unit hierarchies of closed communities."""
    return units.purge_community_units(Warehouse.temporary(spark, folder), confirm=True)


def purge_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Delete orphaned mail and details whose contact does not exist."""
    return side_tables.purge_orphans(Warehouse.temporary(spark, folder), confirm=True)


def purge_email_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the attachments and previews of old emails."""
    return side_tables.purge_email_attachments(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_side_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old logs, mail tracking and cached responses, and expired tokens."""
    return side_tables.purge_side_tables(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_invoice_lines_with_holds(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old invoice lines that are not under legal hold."""
    return invoices.purge_lines_with_holds(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_lines_by_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Delete invoice and subscription lines whose bills have an old due date."""
    return invoices.purge_lines_by_due_date(
        Warehouse.temporary(spark, folder), confirm=True
    )


def purge_expired_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Delete old invoices that are not under legal hold, along with their dependent rows."""
    return invoices.purge_expired_invoices(
        Warehouse.temporary(spark, folder), confirm=True
    )


def tier_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split invoice lines into live, archived and deleted tiers."""
    return line_archive.tier_lines(Warehouse.temporary(spark, folder), confirm=True)


def roll_invoice_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Tier the lines, roll the archive forward a month and a year, then try a shorter retention."""
    warehouse = Warehouse.temporary(spark, folder)
    run_dfs = []
    line_archive.tier_lines(warehouse, confirm=True)
    next_month_policy, next_year_policy = (
        DEFAULT_POLICY.on(_month_start(-months)) for months in (1, 12)
    )
    shortened_policy = replace(
        next_year_policy, invoice_archive_years=next_year_policy.invoice_live_years
    )
    for run_number, policy in enumerate(
        [next_month_policy, next_year_policy, shortened_policy], 1
    ):
        with safeguards(warehouse, policy, f"{warehouse.folder}/backup_{run_number}"):
            metrics_df = line_archive.roll_archive(warehouse, policy, confirm=True)
        run_dfs.append(metrics_df.select(lit(run_number).alias("run_number"), "*"))
    return union_all(run_dfs)


def migrate_copy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge rows that exist only in the legacy copy into the main subscription table."""
    return copy_table.migrate_copy_rows(
        Warehouse.temporary(spark, folder), confirm=True
    )


def load_text_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse dates that arrive as strings and list the values that cannot be parsed."""
    return loading.load_text_dates(Warehouse.temporary(spark, folder), confirm=True)


def backup_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the tables affected by purges, restore them and verify every value."""
    return backup.back_up(Export(spark, folder), create_scratch_folder(spark, "backup"))


def purge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Execute all three phases, then compare the purged tables with the export by id."""
    warehouse, report_path = _create_warehouse_with_cutoffs(
        spark, folder, "reading", "contact"
    )
    execution.execute(warehouse, report_path, confirm=True)
    return audit.audit_purges(warehouse, execution.EXECUTED_TABLES)


def trial_purge_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the export's trial purge by id, and store the findings."""
    return audit.audit_trial(Warehouse.temporary(spark, folder), confirm=True)


def reclaimed_storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Execute all three phases, compact the purged tables and measure the storage reclaimed."""
    warehouse, report_path = _create_warehouse_with_cutoffs(
        spark, folder, "reading", "contact"
    )
    execution.execute(warehouse, report_path, confirm=True)
    return storage.reclaim_storage(warehouse, execution.EXECUTED_TABLES)
