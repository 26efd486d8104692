"""Incremental per-meter backlog of deletable readings, from reading and billing usage streams.

Every old reading is added to the backlog and retracted when it matches the first usage of its
guid, which may arrive years earlier or later. Two stateful operators make this incremental. A
stream-stream join with no watermark looks up a batch's guids and emits the retractions. Each
affected meter then recomputes its aggregates from its pending readings, since a minimum cannot be
retracted directly. A batch reads no other state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get_json_object,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import StructType

from shelflife.functions.dates import from_microseconds, to_microseconds
from shelflife.operators.frames import create_local_df, union_all
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.readings import billing_key, is_old
from shelflife.session import parallel_map
from shelflife.sources import files
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse
from shelflife.streaming.sink import KeyedTable, Monitor

# Placeholder shared by readings that have no real guid.
BLANK_GUID = "00000000-0000-0000-0000-000000000000"

# A key is hot if it exceeds both this fraction of a table's rows and this row count.
HOT_SHARE, HOT_ROWS = 0.001, 1000
# Hot guids are salted into this many buckets; hot meters are split by id ranges of this size.
GUID_SALTS, METER_SPAN = 256, 1 << 16
# Each state key has a fixed overhead, so this many consecutive meter ids share one key.
METERS_PER_KEY = 128

_SUBTOTAL_SCHEMA = """share string, meter bigint, deletable_readings bigint, min_reading_id bigint,
    max_reading_id bigint, oldest_import bigint"""


def _find_hot_keys(df: DataFrame, key: Column) -> list:
    """Find the hot values of a key (at most ``1 / HOT_SHARE``) without a large shuffle."""
    keys = df.select(key.alias("key")).dropna()
    candidates = keys.freqItems(["key"], HOT_SHARE).select(
        explode("key_freqItems").alias("key")
    )
    counts = keys.join(broadcast(candidates), "key").groupBy("key").count()
    threshold = max(HOT_ROWS, HOT_SHARE * df.count())
    return [row.key for row in counts.where(col("count") > threshold).collect()]


def _hot_keys(warehouse: Warehouse, name: str) -> Row:
    """Return the hot ``guids`` and ``meters``. State keys depend on them, so they never change."""
    export = warehouse.export

    def scan_table(table: str, key: Column) -> list:
        file_names = files.list_names(export.spark, export.path(table))
        return _find_hot_keys(export.table(table), key) if file_names else []

    if not warehouse.has(name):
        meter = col("logical_unit_id")
        keys = (
            ("reading", billing_key()),
            ("sm_usage", billing_key()),
            ("reading", meter),
        )
        reading_guids, usage_guids, meters = parallel_map(
            export.spark, lambda args: scan_table(*args), keys
        )
        rows = [(sorted({BLANK_GUID, *reading_guids, *usage_guids}), meters)]
        schema = "guids array<string>, meters array<bigint>"
        with warehouse.change() as txn:
            txn.replace(name, create_local_df(export.spark, rows, schema))
    return warehouse.table(name).first()


def _stream_billed_readings(
    readings: DataFrame, usage: DataFrame, hot_guids: list[str]
) -> DataFrame:
    """Emit each reading once, as soon as both it and any usage of its guid have arrived."""
    is_hot = col("billing_key").isin(hot_guids)

    def add_salt(df: DataFrame, id_col: str) -> DataFrame:
        salt = when(is_hot, pmod(F.hash(id_col), GUID_SALTS)).otherwise(0)
        return df.dropna(subset="billing_key").withColumn("salt", salt)

    usage_keys = add_salt(usage.select("*", billing_key()), "sm_usage_id").select(
        "billing_key", "salt"
    )
    partially_deduped = (
        usage_keys.where(is_hot).dropDuplicates().union(usage_keys.where(~is_hot))
    )
    salts = explode(sequence(lit(0), when(is_hot, GUID_SALTS - 1).otherwise(0)))
    billed_keys = (
        partially_deduped.select("billing_key")
        .dropDuplicates()
        .withColumn("salt", salts)
    )
    return add_salt(readings, "reading_id").join(billed_keys, ["billing_key", "salt"])


def _update_subtotals(events: DataFrame) -> DataFrame:
    """Emit the updated subtotal of each (``share``, ``meter``) that gains or loses a reading."""
    output_columns = StructType.fromDDL(_SUBTOTAL_SCHEMA).names

    # This closure references nothing else in this package, so executors don't need it installed.
    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        columns = ("meter", "reading_id", "imported", "withdrawn")
        changes = np.vstack(
            [np.column_stack([pdf[name] for name in columns]) for pdf in pdfs]
        )
        added, retracted = (changes[changes[:, 3] == flag, :3] for flag in (0, 1))
        stored = np.frombuffer(state.get[0] if state.exists else b"", "<i8").reshape(
            -1, 3
        )
        pending = np.vstack([stored, added])
        pending = pending[~np.isin(pending[:, 1], retracted[:, 1])]
        if len(pending):
            state.update((pending.astype("<i8").tobytes(),))
        elif state.exists:
            state.remove()

        affected_meters = np.unique(changes[:, 0])
        limits = np.iinfo(np.int64)
        meters, reading_ids, import_times = pending[
            np.isin(pending[:, 0], affected_meters)
        ].T

        def aggregate_by_meter(
            ufunc: np.ufunc, initial: int, values: np.ndarray | int
        ) -> np.ndarray:
            result = np.full(len(affected_meters), initial)
            ufunc.at(result, affected_meters.searchsorted(meters), values)
            return result

        aggregates = (
            aggregate_by_meter(np.add, 0, 1),
            aggregate_by_meter(np.minimum, limits.max, reading_ids),
            aggregate_by_meter(np.maximum, limits.min, reading_ids),
            aggregate_by_meter(np.minimum, limits.max, import_times),
        )
        yield pd.DataFrame(
            dict(zip(output_columns, (*key, affected_meters, *aggregates)))
        )

    return events.groupBy("share").applyInPandasWithState(
        update_state, _SUBTOTAL_SCHEMA, "waiting binary", "append", "NoTimeout"
    )


def _stream_backlog_updates(
    name: str, policy: Policy, warehouse: Warehouse, files_per_batch: int
) -> DataFrame:
    hot_keys = _hot_keys(warehouse, f"{name}_hot_keys")
    meter = col("logical_unit_id")
    reading_bucket = when(
        meter.isNull() | meter.isin(hot_keys.meters),
        expr(f"reading_id div {METER_SPAN}"),
    )
    meter_bucket = expr(f"logical_unit_id div {METERS_PER_KEY}")
    readings = warehouse.export.stream("reading", files_per_batch).where(is_old(policy))
    readings = readings.select(
        # Pandas casts ids to float if any is null, so a null meter is encoded only in "share".
        to_json(
            struct(meter_bucket.alias("meters"), reading_bucket.alias("span"))
        ).alias("share"),
        coalesce(meter, lit(0)).alias("meter"),
        "reading_id",
        to_microseconds("date_imported").alias("imported"),
        billing_key(),
    )
    usage = warehouse.export.stream("sm_usage", files_per_batch)
    events = union_all(
        df.select(
            "share",
            "meter",
            "reading_id",
            "imported",
            lit(is_retraction).alias("withdrawn"),
        )
        for is_retraction, df in enumerate(
            [readings, _stream_billed_readings(readings, usage, hot_keys.guids)]
        )
    )
    return _update_subtotals(events)


def unbilled_backlog(policy: Policy = DEFAULT_POLICY) -> Monitor:
    """Build the streaming job that maintains the backlog for a policy's reading horizon.

    Readings with a null guid skip the join. To limit skew, the blank guid, the null meter, and any
    guids and meters that are hot in the files present at first start are spread over many keys.
    """
    name = f"unbilled_backlog_{policy.reading_horizon:%Y%m%dT%H%M%S}"
    subtotals = KeyedTable(name, ("share", "meter"), _SUBTOTAL_SCHEMA)

    def read_backlog(tables: Tables) -> DataFrame:
        meter = when(get_json_object("share", "$.meters").isNotNull(), col("meter"))
        return (
            subtotals.read(tables)
            .where("deletable_readings > 0")
            .groupBy(meter.alias("logical_unit_id"))
            .agg(
                F.sum("deletable_readings").alias("deletable_readings"),
                F.min("min_reading_id").alias("min_reading_id"),
                F.max("max_reading_id").alias("max_reading_id"),
                from_microseconds(F.min("oldest_import")).alias("oldest_import"),
            )
        )

    stream_updates = partial(_stream_backlog_updates, name, policy)
    return Monitor(
        name, stream_updates, subtotals.upsert, read_backlog, output_mode="append"
    )


def stream_unbilled_backlog(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stream readings and usage, and return each meter's count of deletable readings."""
    return unbilled_backlog(policy).replay(spark, folder)
