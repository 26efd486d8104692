"""Streaming aggregations over readings and account activity.

Neither uses a watermark. Readings can arrive months late, and dropping a row would make a cutoff
unsafe or an active account look dormant. State is limited to one small row per day or account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    make_ym_interval,
    when,
)

from shelflife.functions.logic import holds
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.accounts import ACTIVITY_OBJECT_TYPES, extract_activity
from shelflife.sources.schemas import SIDE_RECORD
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse
from shelflife.streaming.sink import KeyedTable, Monitor

_READING_DAYS_TABLE = KeyedTable(
    "reading_days",
    ("day_start",),
    "day_start timestamp_ntz, readings bigint, min_id bigint, max_id bigint",
)
_ACCOUNT_ACTIVITY_TABLE = KeyedTable(
    "account_activity",
    ("contact_id",),
    "contact_id bigint, activity_count bigint, last_activity timestamp_ntz, last_source string",
)


def _stream_daily_reading_stats(
    warehouse: Warehouse, files_per_batch: int
) -> DataFrame:
    return (
        warehouse.export.stream("reading", files_per_batch)
        .filter(col("date_imported").isNotNull())
        .groupBy(
            col("date_imported").cast("date").cast("timestamp_ntz").alias("day_start")
        )
        .agg(
            count("*").alias("readings"),
            F.min("reading_id").alias("min_id"),
            F.max("reading_id").alias("max_id"),
        )
    )


def reading_calendar(tables: Tables) -> DataFrame:
    """Compute both reading ID cutoffs for each retention horizon date from the daily aggregates.

    A late reading shifts the cutoffs of many days, so they are computed at query time rather than
    stored. The unpartitioned windows process only one row per calendar day.
    """
    ascending_window = Window.orderBy("day_start")
    descending_window = Window.orderBy(desc("day_start"))
    return (
        _READING_DAYS_TABLE.read(tables)
        .select(
            col("day_start").cast("date").alias("import_day"),
            "readings",
            F.min("min_id").over(descending_window).alias("first_recent_id"),
            F.max("max_id")
            .over(ascending_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("last_old_id"),
        )
        .withColumn(
            "ids_in_order", ~holds(col("last_old_id") >= col("first_recent_id"))
        )
    )


def _stream_account_activity(warehouse: Warehouse, files_per_batch: int) -> DataFrame:
    latest_date = F.max("record_date")

    def get_kind_if_latest(kind: str) -> Column:
        kind_latest_date = F.max(when(col("source_table") == kind, col("record_date")))
        return when(kind_latest_date == latest_date, kind)

    return (
        extract_activity(warehouse.export.stream(SIDE_RECORD, files_per_batch))
        .groupBy("contact_id")
        .agg(
            count("*").alias("activity_count"),
            latest_date.alias("last_activity"),
            coalesce(*map(get_kind_if_latest, sorted(ACTIVITY_OBJECT_TYPES))).alias(
                "last_source"
            ),
        )
    )


def account_activity(policy: Policy = DEFAULT_POLICY) -> Monitor:
    """Build the streaming job that tracks each account's activity and retention expiry."""

    def read_activity(tables: Tables) -> DataFrame:
        retention_period = make_ym_interval(lit(policy.account_years))
        return _ACCOUNT_ACTIVITY_TABLE.read(tables).withColumn(
            "retain_until", col("last_activity") + retention_period
        )

    return Monitor(
        "account_activity",
        _stream_account_activity,
        _ACCOUNT_ACTIVITY_TABLE.upsert,
        read_activity,
    )


READING_CUTOFFS = Monitor(
    "reading_cutoffs",
    _stream_daily_reading_stats,
    _READING_DAYS_TABLE.upsert,
    reading_calendar,
)


def stream_reading_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings and return the ID cutoffs for each retention horizon date."""
    return READING_CUTOFFS.replay(spark, folder)


def stream_account_activity(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stream invoices, postings, notes and emails to compute each account's earliest deletion date."""
    return account_activity(policy).replay(spark, folder)
