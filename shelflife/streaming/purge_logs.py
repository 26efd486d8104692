"""Monitor purges using the id-range deletion logs of the export and the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_contains_key, max_by

from shelflife.functions.dates import hour_start
from shelflife.functions.measures import percent, total
from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.scans import OrderedScan
from shelflife.sources.schemas import DELETION_LOG, TABLE_SCHEMAS
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Transaction, Warehouse
from shelflife.streaming.sink import Monitor, is_compaction_due

_HOURLY_TABLE = "deletion_hours"
_HOURLY_SCHEMA = """table_name string, hour_start timestamp_ntz, batches bigint,
    records_deleted bigint, progress_id bigint, max_time_ms int"""
_MILESTONE_SCHEMA = """batches_done bigint, total_batches bigint, progress_id bigint,
    total_deleted bigint, records_remaining bigint, percent_complete decimal(5,2)"""


def _stream_deletion_log(warehouse: Warehouse, files_per_batch: int) -> DataFrame:
    export_log = warehouse.export.stream(DELETION_LOG, files_per_batch)
    return union_all([export_log, warehouse.additions(DELETION_LOG, files_per_batch)])


def _aggregate_by_hour(subtotals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("batches", "records_deleted"))
    maxima = (F.max(name).alias(name) for name in ("progress_id", "max_time_ms"))
    return subtotals.groupBy("table_name", "hour_start").agg(*sums, *maxima)


def _append_hourly_subtotals(
    change: Transaction, batch: DataFrame, batch_id: int
) -> None:
    """Append per-batch subtotals, so late-arriving rows always count toward their hour."""
    warehouse_log = change.warehouse.added_rows(batch, TABLE_SCHEMAS[DELETION_LOG])
    entries = union_all([batch, warehouse_log]).select(
        "table_name",
        hour_start("deleted_at").alias("hour_start"),
        lit(1).alias("batches"),
        "records_deleted",
        col("batch_end_id").alias("progress_id"),
        col("execution_time_ms").alias("max_time_ms"),
    )
    change.append(
        _HOURLY_TABLE, _aggregate_by_hour(entries.dropna(subset="hour_start"))
    )
    if is_compaction_due(batch_id):
        change.replace(_HOURLY_TABLE, _aggregate_by_hour(change.table(_HOURLY_TABLE)))


def _read_hourly_totals(tables: Tables) -> DataFrame:
    hourly_totals = _aggregate_by_hour(
        tables.table_or_empty(_HOURLY_TABLE, _HOURLY_SCHEMA)
    )
    rate = (col("records_deleted") / 60).alias("records_per_minute")
    return hourly_totals.select(
        "table_name",
        "hour_start",
        "batches",
        "records_deleted",
        rate,
        "progress_id",
        "max_time_ms",
    )


DELETION_RATE = Monitor(
    "deletion_rate",
    _stream_deletion_log,
    _append_hourly_subtotals,
    _read_hourly_totals,
    follows_warehouse=True,
)


def _milestones(
    earlier: DataFrame, ranges: DataFrame, left: Mapping[str, int], every: int
) -> DataFrame:
    """Compute progress at each multiple of ``every`` ranges and at the latest range.

    Progress is relative to the logged ranges plus the remaining ones in ``left``. The last
    milestone in ``earlier`` holds the running totals, so only the new ``ranges`` are ranked.
    """
    previous_totals = (
        earlier.agg(F.max("batches_done"), F.max("total_deleted")).fillna(0).first()
    )
    batch_totals = ranges.agg(count("*"), total("records_deleted")).first()
    num_logged, num_deleted = map(sum, zip(previous_totals, batch_totals))
    running_totals = (
        OrderedScan.over(ranges, "batch_end_id")
        .with_running_total("batches", lit(1))
        .with_running_total("records", col("records_deleted"))
        .rows.select(
            (col("batches") + previous_totals[0]).alias("batches_done"),
            col("batch_end_id").alias("progress_id"),
            (col("records") + previous_totals[1]).alias("total_deleted"),
        )
    )
    batches_done = col("batches_done")
    total_batches = lit(num_logged + left["ranges_left"]).cast("bigint")
    return (
        union_all([earlier, running_totals])
        .filter((batches_done % every == 0) | (batches_done == num_logged))
        .select(
            "batches_done",
            total_batches.alias("total_batches"),
            "progress_id",
            "total_deleted",
            (num_deleted + left["records_left"] - col("total_deleted")).alias(
                "records_remaining"
            ),
            percent(batches_done, total_batches).alias("percent_complete"),
        )
    )


def purge_progress(log_table: str = DELETION_LOG, every: int = 1000) -> Monitor:
    """Build the job that reports the warehouse's reading purge at intervals of ``every`` ranges.

    The remaining counts come from the transaction that committed the log rows, so the totals are
    correct no matter how far the job lags behind the purge.
    """
    name = f"{log_table}_progress"

    def stream_manifests(warehouse: Warehouse, files_per_batch: int) -> DataFrame:
        return warehouse.additions(log_table, files_per_batch)

    def write_milestones(change: Transaction, batch: DataFrame, batch_id: int) -> None:
        purge_manifests = batch.filter(map_contains_key("notes", "ranges_left"))
        if remaining := collect_scalar(purge_manifests, max_by("notes", "number")):
            ranges = change.warehouse.added_rows(
                purge_manifests, "batch_end_id bigint, records_deleted int"
            )
            change.replace(
                name, _milestones(read_milestones(change), ranges, remaining, every)
            )

    def read_milestones(tables: Tables) -> DataFrame:
        return tables.table_or_empty(name, _MILESTONE_SCHEMA)

    return Monitor(
        name,
        stream_manifests,
        write_milestones,
        read_milestones,
        follows_warehouse=True,
    )


def stream_deletion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the deletion log stream into hourly batch count, rate and progress per table."""
    return DELETION_RATE.replay(spark, folder)
