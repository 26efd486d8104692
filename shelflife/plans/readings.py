"""Purge, archive and restore meter readings, by far the largest table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shelflife.functions.dates import before, since
from shelflife.functions.logic import holds
from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import lookup_join, unmatched
from shelflife.plans.removal import add_to_trail, to_ledger, remove, build_run_name
from shelflife.plans.staging import stage_old_readings
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import readings as rule
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse

READING_ARCHIVE = "reading_archive"
CLEANUP_RUNS = "reading_cleanup_runs"


def build_id_rule_ledger(
    tables: Tables, cutoff: int | None, policy: Policy
) -> DataFrame:
    """Return a ledger of readings up to the cutoff with an old ``reading_date`` and no usage by id."""
    candidates_df = tables.table("reading").filter(
        (col("reading_id") <= lit(cutoff))
        & before("reading_date", policy.reading_horizon)
    )
    billed_ids_df = tables.table("sm_usage").select("reading_id")
    return to_ledger(unmatched(candidates_df, billed_ids_df), "reading")


def purge_by_id_link(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    confirm: bool = False,
) -> DataFrame:
    """Purge readings with an old ``reading_date`` and no usage by id; return counts per outcome."""
    cutoff = read_cutoff(
        warehouse.spark, report_path, "reading", policy.reading_horizon
    )
    run = build_run_name("readings_by_id_link", policy.reading_horizon)
    retention_reason = (
        when(~holds(col("reading_id") <= lit(cutoff)), "above_cutoff")
        .when(col("reading_date").isNull(), "undated")
        .when(since("reading_date", policy.reading_horizon), "recent")
    )
    readings_df = warehouse.labelled("reading").select(
        "row_id", retention_reason.alias("outcome")
    )
    with warehouse.change(confirm) as txn:
        ledger = txn.append(run, build_id_rule_ledger(warehouse, cutoff, policy))
        remove(txn, run, ledger, ["reading"])
    billing_outcome = when(col("table_name").isNull(), "billed").otherwise("deleted")
    candidates_df = readings_df.filter("outcome IS NULL").join(ledger, "row_id", "left")
    return (
        union_all(
            [readings_df.dropna(), candidates_df.withColumn("outcome", billing_outcome)]
        )
        .groupBy("outcome")
        .agg(
            count("*").alias("readings"),
            F.min("row_id").alias("min_reading_id"),
            F.max("row_id").alias("max_reading_id"),
        )
    )


def get_readings_due_for_cleanup(
    tables: Tables, run_dates: Collection[date], policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the readings that successive cleanups on these dates delete, with their ``run_date``.

    A later run sees all the usage that an earlier one saw. A reading is therefore deleted by the
    first run in which it is old, or not at all, and a single join with usage covers all runs.
    """
    policies = {run_date: policy.on(run_date) for run_date in sorted(run_dates)}
    visible_dates = (
        when(~holds(since("created_on", p.as_of)), day) for day, p in policies.items()
    )
    expired_dates = (when(rule.is_old(p), day) for day, p in policies.items())
    usage_df = (
        tables.table("sm_usage")
        .groupBy(rule.billing_key())
        .agg(F.min(coalesce(*visible_dates, lit(date.max))).alias("first_seen"))
    )
    expired_df = (
        tables.table("reading")
        .filter(rule.is_old(policies[max(policies)]))
        .select(
            "reading_id", rule.billing_key(), coalesce(*expired_dates).alias("run_date")
        )
    )
    return (
        lookup_join(expired_df, usage_df, "billing_key")
        .filter(~holds(col("first_seen") <= col("run_date")))
        .select(
            "reading_id",
            "run_date",
            col("first_seen").isNotNull().alias("billed_later"),
        )
    )


def monthly_cleanup(
    warehouse: Warehouse,
    run_date: date,
    policy: Policy = DEFAULT_POLICY,
    *,
    due: DataFrame | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Run the scheduled cleanup for one date, unless already done, and return the full run log.

    A run sees only the usage written before its date. ``billed_later`` counts the deleted readings
    that later usage references, which shows whether the retention period is long enough. Runs
    executed back to back in date order can share a materialized result of
    :func:`get_readings_due_for_cleanup` through ``due``.
    """
    policy = policy.on(run_date)
    run = build_run_name("monthly_readings", policy.reading_horizon)
    if warehouse.is_done(run):
        return warehouse.table(CLEANUP_RUNS)
    if due is None:
        to_delete_df = get_readings_due_for_cleanup(warehouse, [run_date], policy)
    else:
        to_delete_df = due.filter(col("run_date") == run_date)
    with warehouse.change(confirm) as txn:
        ledger = txn.append(run, to_ledger(to_delete_df, "reading", "billed_later"))
        log_entry_df = remove(txn, run, ledger, ["reading"]).select(
            lit(run_date).alias("run_date"),
            lit(policy.reading_horizon.date()).alias("cutoff_date"),
            col("rows_deleted").alias("records_deleted"),
            col("rows_retained").alias("records_retained"),
            ledger.agg(count_if("billed_later")).scalar().alias("billed_later"),
        )
        txn.append(CLEANUP_RUNS, log_entry_df)
        txn.finish(run)
        return txn.table(CLEANUP_RUNS)


def archive_and_purge(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Move old unbilled readings to the archive and return row counts by import year.

    If they exceed the policy's deletion limit, nothing is moved and the status is ``REFUSED``.
    """
    readings_df = warehouse.table("reading")
    staged_df = stage_old_readings(warehouse, policy, confirm=confirm).select(
        "reading_id"
    )
    if staged_df.count() * 100 > readings_df.count() * policy.max_deletion_percent:
        return _count_by_import_year(
            readings_df, readings_df.filter(lit(False)), readings_df, "REFUSED"
        )

    to_archive_df = readings_df.filter(rule.is_old(policy)).join(
        staged_df, "reading_id", "left_semi"
    )
    if warehouse.has(READING_ARCHIVE):
        # Restored readings remain in the archive, so skip them to avoid duplicates.
        to_archive_df = to_archive_df.join(
            warehouse.table(READING_ARCHIVE), "reading_id", "left_anti"
        )
    with warehouse.change(confirm) as txn:
        txn.append(
            READING_ARCHIVE, to_archive_df, {"import_year": F.year("date_imported")}
        )
        archive_df = txn.table(READING_ARCHIVE)
        txn.require_none(
            staged_df.join(archive_df, "reading_id", "left_anti"),
            "a staged reading is not archived",
        )
        run = build_run_name("archived_readings", policy.reading_horizon)
        remove(txn, run, to_ledger(staged_df, "reading"), ["reading"])
        archived_df = archive_df.join(staged_df, "reading_id", "left_semi")
        return _count_by_import_year(
            readings_df, archived_df, txn.table("reading"), "APPLIED"
        )


def _count_by_import_year(
    readings_df: DataFrame, archived_df: DataFrame, retained_df: DataFrame, status: str
) -> DataFrame:
    dfs_by_metric = {
        "rows_before": readings_df,
        "rows_archived": archived_df,
        "rows_retained": retained_df,
    }
    year = F.year("date_imported").alias("import_year")
    return (
        union_all(
            df.select(year, lit(metric).alias("part"))
            for metric, df in dfs_by_metric.items()
        )
        .groupBy("import_year")
        .agg(
            *(count_if(col("part") == metric).alias(metric) for metric in dfs_by_metric)
        )
        .withColumn("status", lit(status))
    )


def restore_from_archive(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Restore archived readings within an extended retention period, leaving the archive intact.

    Returns the live readings that are also archived. Restored rows are appended as new files, so
    the live table is not rewritten.
    """
    archive_df = warehouse.table(READING_ARCHIVE)
    # Most live readings are newer than any archived one, so filter them out before joining.
    in_archive_range = col("reading_id") <= lit(
        collect_scalar(archive_df, F.max("reading_id"))
    )
    live_df = warehouse.table("reading")
    recent_df = archive_df.filter(rule.is_recent(policy))
    missing_df = recent_df.join(
        live_df.filter(in_archive_range), "reading_id", "left_anti"
    )
    with warehouse.change(confirm) as txn:
        restored_df = txn.append("reading", missing_df)
        run = build_run_name("restored_readings", policy.reading_horizon)
        add_to_trail(txn, run, to_ledger(restored_df, "reading"), restored=True)
        txn.require_size("reading", live_df.unionByName(restored_df))
        merged_df = txn.table("reading").filter(in_archive_range)
        id_counts_df = (
            union_all(
                [
                    live_df.filter(in_archive_range),
                    merged_df.withColumn("kept", lit(True)),
                ]
            )
            .groupBy("reading_id")
            .agg(count("kept").alias("copies"))
        )
        txn.require_none(
            id_counts_df.filter("copies <> 1"), "a live reading was lost or doubled"
        )
        return merged_df.join(archive_df, "reading_id", "left_semi")
