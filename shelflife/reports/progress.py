"""Purge progress reports based on the id ranges in the deletion log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    lit,
    sqrt,
    struct,
    try_add,
    try_divide,
    when,
)

from shelflife.functions.dates import since
from shelflife.functions.logic import holds
from shelflife.operators.frames import collect_scalar, aggregate_to_rows, union_all
from shelflife.operators.joins import lookup_join
from shelflife.operators.ranges import flag_ids_in_ranges, merge_overlapping_ranges
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import readings as rule
from shelflife.sources.schemas import DELETION_LOG, TABLE_SCHEMAS
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import open_tables


def _log(tables: Tables) -> DataFrame:
    return tables.table_or_empty(DELETION_LOG, TABLE_SCHEMAS[DELETION_LOG])


def deletion_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the batch count, deleted row count and resume id for each table."""
    return (
        _log(open_tables(spark, folder))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("batches"),
            F.sum("records_deleted").alias("total_deleted"),
            F.max("batch_end_id").alias("progress_id"),
            try_add(F.max("batch_end_id"), lit(1)).alias("resume_id"),
            F.min("deleted_at").alias("started"),
            F.max("deleted_at").alias("last_batch"),
            avg("execution_time_ms").alias("avg_time_ms"),
        )
    )


def completion_estimate(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate the reading purge's remaining run time from its throughput in the last hour.

    Remaining work is measured in deletable rows, since id ranges contain gaps and billed readings.
    """
    tables = open_tables(spark, folder)
    log = _log(tables).filter(col("table_name") == "reading")
    checkpoint_id = collect_scalar(log, F.max("batch_end_id")) or 0
    cutoff_id = collect_scalar(tables.table("reading"), rule.first_recent_id(policy))
    remaining = rule.deletable_readings(tables, policy).filter(
        (col("reading_id") > checkpoint_id) & (col("reading_id") < lit(cutoff_id))
    )
    # Intervals between consecutive batches sum to max - min, so their average needs no sort.
    elapsed_seconds = (
        (F.max("deleted_at") - F.min("deleted_at")).cast("decimal(18,6)").cast("double")
    )
    remaining_batches = try_divide("remaining_records", "avg_per_batch")
    return (
        log.filter(since("deleted_at", policy.as_of - timedelta(hours=1)))
        .agg(
            F.count("*").alias("recent_batches"),
            avg("records_deleted").alias("avg_per_batch"),
            try_divide(elapsed_seconds, F.count("*") - 1).alias(
                "avg_seconds_per_batch"
            ),
        )
        .withColumn("remaining_records", remaining.agg(F.count("*")).scalar())
        .withColumn(
            "estimated_seconds", remaining_batches * col("avg_seconds_per_batch")
        )
    )


def deletion_log_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Merge logged id ranges into contiguous ranges, exposing gaps that a restart would skip."""
    ranges = _log(open_tables(spark, folder)).select(
        "table_name",
        col("batch_start_id").alias("start_id"),
        col("batch_end_id").alias("end_id"),
        lit(1).alias("batches"),
        "records_deleted",
    )
    return merge_overlapping_ranges(
        ranges, "table_name", ["batches", "records_deleted"]
    )


def unusual_deletion_batches(
    spark: SparkSession, folder: str, sigmas: float = 3.0
) -> DataFrame:
    """List batches with an outlier row count or unusually long run time, by per-table z-score."""
    log = _log(open_tables(spark, folder))

    # Sum the moments as exact integers so rounding cannot push a z-score over the threshold.
    def compute_moments(column: str) -> Column:
        value = col(column).cast("decimal(10,0)")
        count, total = F.count(column), F.sum(value)
        scaled_stddev = sqrt(count * F.sum(value * value) - total * total)
        return struct(
            count.alias("count"), total.alias("sum"), scaled_stddev.alias("spread")
        )

    def compute_z_score(column: str, stats_column: str) -> Column:
        value = col(column).cast("decimal(10,0)")
        scaled_deviation = value * col(f"{stats_column}.count") - col(
            f"{stats_column}.sum"
        )
        return try_divide(
            scaled_deviation.cast("double"), col(f"{stats_column}.spread")
        )

    table_stats = log.groupBy("table_name").agg(
        compute_moments("records_deleted").alias("volumes"),
        compute_moments("execution_time_ms").alias("times"),
    )
    return (
        lookup_join(log, table_stats, "table_name", "inner")
        .select(
            "log_id",
            "table_name",
            "records_deleted",
            "execution_time_ms",
            compute_z_score("records_deleted", "volumes").alias("volume_score"),
            compute_z_score("execution_time_ms", "times").alias("time_score"),
        )
        .filter((F.abs("volume_score") > sigmas) | (col("time_score") > sigmas))
    )


def post_purge_validation(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check for deletable readings that remain in logged or skipped id ranges."""
    tables = open_tables(spark, folder)
    ranges = (
        _log(tables)
        .filter(col("table_name") == "reading")
        .select(
            col("batch_start_id").alias("start_id"), col("batch_end_id").alias("end_id")
        )
    )
    checkpoint_id = collect_scalar(ranges, F.max("end_id"))
    within_checkpoint = (
        lit(False) if checkpoint_id is None else col("reading_id") <= checkpoint_id
    )
    readings = tables.table("reading").select("reading_id", "guid", "date_imported")
    range_flagged = flag_ids_in_ranges(
        readings.filter(within_checkpoint), "reading_id", ranges, "logged"
    )
    pending = readings.filter(~within_checkpoint)
    is_old = rule.is_old(policy)
    # Nearly all readings up to the checkpoint are old, so only recent pending ones skip the join.
    candidates = union_all([range_flagged, pending.filter(is_old)])
    billing_flagged = rule.with_billed_by_guid(candidates, tables.table("sm_usage"))
    is_logged = col("logged")
    is_deletable = is_old & ~col("billed_by_guid")
    zone_conditions = {
        "logged": is_logged,
        "skipped": ~is_logged,
        "pending": is_logged.isNull(),
    }
    return aggregate_to_rows(
        union_all([billing_flagged, pending.filter(~holds(is_old))]),
        (
            {
                "id_zone": zone,
                "readings": count_if(in_zone),
                "deletable": count_if(in_zone & is_deletable),
                "min_deletable_id": F.min(
                    when(in_zone & is_deletable, col("reading_id"))
                ),
                "max_deletable_id": F.max(
                    when(in_zone & is_deletable, col("reading_id"))
                ),
            }
            for zone, in_zone in zone_conditions.items()
        ),
    ).withColumn("passed", (col("id_zone") == "pending") | (col("deletable") == 0))
