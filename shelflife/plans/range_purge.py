"""Resumable purge of readings, logged by id range and committed in waves."""

from __future__ import annotations

import logging
import time
from bisect import bisect_left
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from shelflife.errors import InputError
from shelflife.functions.logic import holds
from shelflife.functions.measures import total
from shelflife.operators.frames import create_local_df
from shelflife.operators.ranges import range_bounds
from shelflife.operators.scans import OrderedScan
from shelflife.plans.batch_log import RANGE_SCHEMA, BatchLog
from shelflife.plans.removal import remove, build_run_name
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import readings as rule
from shelflife.session import materialize, run_concurrently
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.layout import MAX_ID_PARTITIONS
from shelflife.sources.schemas import DELETION_LOG
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

FORECAST_TABLE = "reading_purge_outlook"
FORECAST_SCHEMA = "ranges_left bigint, records_left bigint, estimated_seconds double"

# Each wave has a fixed overhead of a few Spark jobs, so by default it deletes about this many rows.
ROWS_PER_WAVE = 1_000_000


class WaveBoundary(NamedTuple):
    """The last id of a wave, with the cumulative range and deleted row counts up to that id."""

    batch_end_id: int
    ranges: int
    records: int


def default_wave_count(row_count: int) -> int:
    """Return the wave count for a row count, capped at the partition limit to avoid extra rewrites."""
    return max(1, min(ceil(row_count / ROWS_PER_WAVE), MAX_ID_PARTITIONS))


def _find_deletable_ids_by_range(
    tables: Tables, policy: Policy, checkpoint_id: int, last_id: int, width: int
) -> DataFrame:
    """Return each non-empty id range with its deletable ``row_ids``, at most ``width`` per range."""
    row_id = col("reading_id")
    candidates_df = tables.table("reading").filter(
        (row_id > checkpoint_id) & (row_id <= last_id)
    )
    is_deletable = holds(rule.is_old(policy)) & ~col("billed_by_guid")
    bounds = range_bounds(row_id, lit(checkpoint_id), lit(last_id), width)
    return (
        rule.with_billed_by_guid(candidates_df, tables.table("sm_usage"))
        .groupBy(lit("reading").alias("table_name"), *bounds)
        .agg(
            count_if(is_deletable).alias("records_deleted"),
            collect_list(when(is_deletable, row_id)).alias("row_ids"),
        )
    )


def _ranges_to_ledger(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.select("table_name", explode("row_ids").alias("row_id"))


def plan_waves(
    ranges_df: DataFrame, waves: int | None = None
) -> tuple[DataFrame, list[WaveBoundary]]:
    """Split materialized ranges into waves that each delete roughly the same number of rows.

    Produces exactly ``waves`` waves, unless there are fewer ranges. Also returns the ranges,
    materialized in sorted order if there are several waves, so each wave reads only its own files.
    """
    aggregations = F.max("batch_end_id"), count("*"), total("records_deleted")
    last_boundary = WaveBoundary(*ranges_df.agg(*aggregations).first())
    waves = min(
        last_boundary.ranges, waves or default_wave_count(last_boundary.records)
    )
    if waves <= 1:
        return ranges_df, [last_boundary] * waves
    ordered_scan = OrderedScan.over(ranges_df, "batch_end_id")
    cumulative_df = materialize(
        ordered_scan.with_running_total("ranges", lit(1))
        .with_running_total("records", col("records_deleted"))
        .rows.select(*WaveBoundary._fields)
    )
    bucket = expr(f"records * {waves} div {max(1, last_boundary.records)}")
    buckets, bucket_starts = zip(
        *sorted(cumulative_df.groupBy(bucket).agg(F.min("ranges")).collect())
    )
    split_points = [0]
    for wave in range(1, waves):
        target = bucket_starts[min(bisect_left(buckets, wave), len(bucket_starts) - 1)]
        # Give every wave at least one range, even if a single range spans several buckets.
        split_points.append(
            min(
                max(target, split_points[-1] + 1), last_boundary.ranges - (waves - wave)
            )
        )
    boundary_rows = sorted(
        cumulative_df.filter(col("ranges").isin(split_points)).collect()
    )
    return ordered_scan.rows, [*map(WaveBoundary._make, boundary_rows), last_boundary]


def _store_forecast(
    txn: Transaction,
    boundaries: list[WaveBoundary],
    waves_done: int,
    elapsed_seconds: float,
) -> None:
    """Record the work remaining after ``waves_done`` waves and its duration at the current rate."""
    current = boundaries[waves_done - 1]
    last = boundaries[-1]
    remaining = last.ranges - current.ranges, last.records - current.records
    txn.notes.update(ranges_left=remaining[0], records_left=remaining[1])
    if len(boundaries) > 1 or txn.has(FORECAST_TABLE):
        forecast = (
            *remaining,
            elapsed_seconds * (len(boundaries) - waves_done) / waves_done,
        )
        txn.replace(
            FORECAST_TABLE, create_local_df(txn.spark, [forecast], FORECAST_SCHEMA)
        )
        logger.info(
            "%s ranges with %s readings to remove are left: %.0f seconds", *forecast
        )


def purge_by_range(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    width: int = 1000,
    up_to: int | None = None,
    waves: int | None = None,
    stop_after: int | None = None,
    log_table: str = DELETION_LOG,
    confirm: bool = False,
) -> DataFrame:
    """Purge old unbilled readings from the logged checkpoint up to the report's cutoff.

    Every non-empty range of ``width`` ids is logged and returned. Readings are evaluated once and
    then deleted in ``waves`` of similar size, by default about a million rows each. Each wave is
    committed with its log rows, so a restart neither repeats nor skips a range. To fit a
    maintenance window, ``up_to`` ends the run at an earlier id and ``stop_after`` limits the number
    of waves.
    """
    if waves is not None and waves < 1:
        raise InputError("a purge needs at least one wave")
    spark = warehouse.spark
    start_time = time.monotonic()
    batch_log = BatchLog(warehouse, ["reading"], log_table)
    checkpoint_id = batch_log.positions["reading"]
    empty_df = create_local_df(spark, [], RANGE_SCHEMA)
    last_id = read_cutoff(spark, report_path, "reading", policy.reading_horizon)
    if last_id is not None and up_to is not None:
        last_id = min(last_id, up_to)
    if last_id is None or last_id <= checkpoint_id:
        return empty_df.drop("table_name")
    ranges_df = _find_deletable_ids_by_range(
        warehouse, policy, checkpoint_id, last_id, width
    )
    if not confirm:
        return ranges_df.drop("table_name", "row_ids")

    ranges_df, boundaries = plan_waves(materialize(ranges_df), waves)
    run = build_run_name("readings_by_range", policy.reading_horizon)
    prev_end_id = checkpoint_id
    with warehouse.admitted(_ranges_to_ledger(ranges_df), ["reading"]):
        for wave_number, boundary in enumerate(boundaries[:stop_after], 1):
            wave_df = ranges_df.filter(
                col("batch_end_id").between(prev_end_id + 1, boundary.batch_end_id)
            )
            with warehouse.change() as txn:
                # The ranges are already materialized, so the ledger need not be written first.
                write_ledger = partial(txn.append, run, _ranges_to_ledger(wave_df))
                delete_rows = partial(
                    remove, txn, run, _ranges_to_ledger(wave_df), ["reading"]
                )
                run_concurrently(spark, write_ledger, delete_rows)
                batch_log.append(txn, wave_df.drop("row_ids"))
                _store_forecast(
                    txn, boundaries, wave_number, time.monotonic() - start_time
                )
            prev_end_id = boundary.batch_end_id
    log_df = warehouse.table_or_empty(log_table, RANGE_SCHEMA).to(empty_df.schema)
    return log_df.filter(
        f"table_name = 'reading' AND batch_end_id > {checkpoint_id}"
    ).drop("table_name")


def resume_purge(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    width: int = 10_000,
    confirm: bool = False,
) -> DataFrame:
    """Resume the purge in ``deletion_log``; return each range with deletions and a running total.

    Readings at or below the logged checkpoint are retained, even in ranges that the log skipped.
    """
    previously_deleted = BatchLog(warehouse, ["reading"]).deleted_so_far
    ranges_df = purge_by_range(
        warehouse, report_path, policy, width=width, confirm=confirm
    )
    records_deleted = col("records_deleted")
    return (
        OrderedScan.over(ranges_df.filter(records_deleted > 0), "batch_start_id")
        .with_running_total("total_deleted", records_deleted)
        .rows.withColumn("total_deleted", col("total_deleted") + previously_deleted)
    )
