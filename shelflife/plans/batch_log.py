"""The log of purged id ranges, used as a checkpoint to resume an interrupted purge."""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    localtimestamp,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shelflife.functions.measures import sum_if
from shelflife.operators.frames import collect_scalar
from shelflife.sources.schemas import DELETION_LOG, schema_of
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Transaction

RANGE_SCHEMA = "table_name string, batch_start_id bigint, batch_end_id bigint, records_deleted bigint"
_MILLISECOND = timedelta(milliseconds=1)


class BatchLog:
    """A log with the ``deletion_log`` schema, and the given tables' progress at the start of a run.

    ``positions`` holds each table's high-water mark: the highest id its purge had reached, or 0 if
    it had not started. ``deleted_so_far`` is the total number of rows logged for those tables.
    """

    def __init__(
        self, tables: Tables, names: Sequence[str], log_table: str = DELETION_LOG
    ) -> None:
        self._log_table = log_table
        self._wave_began = time.monotonic()
        self.deleted_so_far = 0
        high_water_marks = [0] * len(names)
        if tables.has(log_table):
            table_name = col("table_name")
            max_end_ids = (
                F.max(when(table_name == name, col("batch_end_id"))) for name in names
            )
            total_deleted = sum_if(table_name.isin(*names), "records_deleted")
            stats = tables.table(log_table).agg(total_deleted, *max_end_ids).first()
            self.deleted_so_far, *high_water_marks = (value or 0 for value in stats)
        self.positions = dict(zip(names, high_water_marks))

    def append(self, txn: Transaction, ranges_df: DataFrame) -> DataFrame:
        """Log one wave of id ranges under new log ids, in the transaction that deleted their rows.

        Timing is measured per wave: its wall-clock end time and the time since the previous wave.
        Ranges run in parallel, so each gets an equal share of the duration and a timestamp
        interpolated by id. Shares are rounded up or down based on a hash to preserve the total.
        Extra columns in ``ranges_df`` are logged unchanged.
        """
        if not txn.confirmed:
            return ranges_df
        start_time, self._wave_began = self._wave_began, time.monotonic()
        wave_ms = 1000 * (self._wave_began - start_time)
        end_id = col("batch_end_id")
        stats_struct = struct(
            count("*").alias("ranges"),
            F.min("batch_start_id").cast("double").alias("first"),
            F.max(end_id).cast("double").alias("last"),
        )
        wave_stats = ranges_df.agg(stats_struct).scalar()
        ms_before_end = (
            wave_ms
            * (wave_stats["last"] - end_id)
            / (wave_stats["last"] - wave_stats["first"] + 1)
        )
        rounding_offset = pmod(xxhash64("table_name", end_id), 1000) / 1000
        last_log_id = 0
        if txn.has(self._log_table):
            last_log_id = (
                collect_scalar(txn.table(self._log_table), F.max("log_id")) or 0
            )
        entries_df = ranges_df.select(
            (monotonically_increasing_id() + last_log_id + 1).alias("log_id"),
            "table_name",
            "batch_start_id",
            "batch_end_id",
            col("records_deleted").cast("int"),
            (localtimestamp() - ms_before_end * _MILLISECOND).alias("deleted_at"),
            floor(wave_ms / wave_stats["ranges"] + rounding_offset)
            .cast("int")
            .alias("execution_time_ms"),
            *ranges_df.drop(*schema_of(DELETION_LOG).names).columns,
        )
        logged_df = txn.append(self._log_table, entries_df).select(*ranges_df.columns)
        return logged_df.withColumn(
            "records_deleted", col("records_deleted").cast("bigint")
        )
