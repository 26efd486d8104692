"""Exactly-once sink that writes micro-batches to a warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from shelflife.session import scratch_scope
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Transaction, Warehouse

BATCHES_PER_COMPACTION = 32

# Streams keep one state row per account or guid, so use RocksDB to keep that state off the heap.
_PROVIDER_CLASS_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_CONF = {
    _PROVIDER_CLASS_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join task instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB settings the user left unset. A query copies them at start."""
    with _STREAM_START_LOCK:
        use_rocksdb = spark.conf.get(_PROVIDER_CLASS_KEY, None) in (
            None,
            ROCKSDB_STATE_STORE_CONF[_PROVIDER_CLASS_KEY],
        )
        unset_keys = [
            key
            for key in ROCKSDB_STATE_STORE_CONF
            if use_rocksdb and spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def is_compaction_due(batch_id: int) -> bool:
    """Return whether this batch should also compact previously appended files into one version."""
    return (batch_id + 1) % BATCHES_PER_COMPACTION == 0


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key.

    Each batch appends only the changed rows and readers take the latest row per key, so the cost
    of a batch does not grow with the table.
    """

    name: str
    keys: tuple[str, ...]
    schema: str

    def upsert(self, txn: Transaction, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` by key."""
        txn.append(self.name, rows.withColumn("batch_id", lit(batch_id).cast("bigint")))
        if is_compaction_due(batch_id):
            txn.replace(self.name, self._latest(txn))

    def read(self, tables: Tables) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(tables).drop("batch_id")

    def _latest(self, tables: Tables) -> DataFrame:
        df = tables.table_or_empty(self.name, f"{self.schema}, batch_id bigint")
        value_columns = [column for column in df.columns if column not in self.keys]
        latest_values = (
            max_by(column, "batch_id").alias(column) for column in value_columns
        )
        return df.groupBy(*self.keys).agg(*latest_values)


@dataclass(frozen=True)
class Monitor:
    """A streaming job, defined by its update stream, batch writer and result reader.

    A job with ``follows_warehouse`` set also receives its own manifests, as empty batches.
    """

    name: str
    updates: Callable[[Warehouse, int], DataFrame]
    store: Callable[[Transaction, DataFrame, int], None]
    read: Callable[[Tables], DataFrame]
    follows_warehouse: bool = False
    output_mode: str = "update"

    def start(
        self,
        warehouse: Warehouse,
        *,
        every: str | None = None,
        files_per_batch: int = 1000,
    ) -> StreamingQuery:
        """Process new files on a trigger interval such as ``1 minute``, or until caught up.

        Progress is checkpointed in the warehouse, so a restart resumes where the last run stopped.
        """
        step = f"stream/{self.name}"

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if warehouse.is_done(step, batch_id):
                # Committed just before a shutdown. Spark must still compute it to save its state.
                batch.write.format("noop").mode("append").save()
                return
            if self.follows_warehouse and batch.isEmpty():
                return
            warehouse.refresh()
            with scratch_scope(), warehouse.change() as txn:
                self.store(txn, batch, batch_id)
                txn.finish(step, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates(warehouse, files_per_batch)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse.folder}/_streams/{self.name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        with _use_rocksdb_state_store(warehouse.spark):
            return writer.start()

    def catch_up(
        self, warehouse: Warehouse, *, files_per_batch: int = 1000
    ) -> DataFrame:
        """Process all available files, stop, and return the stored result."""
        self.start(warehouse, files_per_batch=files_per_batch).awaitTermination()
        return self.read(warehouse)

    def replay(self, spark: SparkSession, folder: str) -> DataFrame:
        """Run the job over a whole export in a temporary warehouse and return the result."""
        return self.catch_up(Warehouse.temporary(spark, folder))
