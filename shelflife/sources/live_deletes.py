"""Delete rows from the live source database in small, throttled, logged transactions.

Spark's JDBC writer can only insert, so tasks use a Python DB-API connection instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array

from shelflife.functions.logic import translate
from shelflife.operators.scans import OrderedScan
from shelflife.sources.schemas import TABLE_SCHEMAS, id_column

_CREATE_LOG_SQL = """
    CREATE TABLE IF NOT EXISTS purge_transaction_log (
        run VARCHAR(100) NOT NULL,
        table_name VARCHAR(64) NOT NULL,
        batch_start_id BIGINT NOT NULL,
        batch_end_id BIGINT NOT NULL,
        records_deleted INT NOT NULL,
        execution_time_ms INT NOT NULL,
        deleted_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP,
        PRIMARY KEY (run, table_name, batch_start_id))"""


@dataclass(frozen=True)
class LiveDatabase:
    """Connection and throttling settings for the source database.

    ``connect`` runs on executors and returns a connection with autocommit disabled.
    ``placeholder`` is its SQL parameter marker. A side table's primary key is named ``<kind>_id``.
    ``rows_by_table`` and ``pause_by_table`` override the default batch size and pause per table.
    If ``rows_per_transaction`` is unset, the policy's batch sizes apply.
    """

    connect: Callable[[], Any] = field(repr=False)
    placeholder: str = "%s"
    rows_per_transaction: int | None = None
    pause_seconds: float = 0.1
    connections: int = 4
    rows_by_table: Mapping[str, int] = field(default_factory=dict)
    pause_by_table: Mapping[str, float] = field(default_factory=dict)

    def create_log(self) -> None:
        """Create the transaction log table if it does not exist."""
        connection = self.connect()
        try:
            connection.cursor().execute(_CREATE_LOG_SQL)
            connection.commit()
        finally:
            connection.close()

    def batches(
        self, ledger_df: DataFrame, batch_sizes: Mapping[str, int]
    ) -> DataFrame:
        """Split a ledger into batches of adjacent IDs, with one ``row_ids`` array per transaction.

        ``batch_sizes`` applies to tables with no batch size configured on this database. If the
        ledger has a ``delete_round`` column, a batch never spans multiple rounds.
        """
        delete_round = (
            col("delete_round") if "delete_round" in ledger_df.columns else lit(1)
        )
        keys_df = ledger_df.select(
            "table_name", delete_round.alias("delete_round"), "row_id"
        )
        group_columns = ["table_name", "delete_round"]
        default_sizes = {
            table: self.rows_per_transaction or size
            for table, size in batch_sizes.items()
        }
        return (
            OrderedScan.over(keys_df, "row_id", group_columns)
            .with_running_total("rank", lit(1))
            .rows.withColumn(
                "size", translate("table_name", {**default_sizes, **self.rows_by_table})
            )
            .groupBy(*group_columns, expr("(rank - 1) div size").alias("batch"))
            .agg(sort_array(collect_list("row_id")).alias("row_ids"))
        )

    def delete(
        self, run_id: str, batches_df: DataFrame, guards: Mapping[str, str]
    ) -> DataFrame:
        """Return a DataFrame that deletes the batches when evaluated, with one row per transaction.

        Each delete commits atomically with its log row, which makes retries idempotent: a retried
        task reports the logged count, so executor loss neither repeats nor miscounts a batch.
        ``guards`` maps a table to a SQL predicate that a row must still satisfy to be deleted.
        """
        connect = self.connect
        placeholder = self.placeholder
        default_pause = self.pause_seconds
        pause_by_table = dict(self.pause_by_table)
        key_columns = {table: id_column(table) for table in TABLE_SCHEMAS}

        # These closures refer to nothing else in this package, so executors need not install it.
        def delete_batch(cursor: Any, table: str, ids: list[int]) -> tuple[int, bool]:
            cursor.execute(
                "SELECT records_deleted FROM purge_transaction_log"
                f" WHERE run = {placeholder} AND table_name = {placeholder} AND batch_start_id = {placeholder}",
                (run_id, table, ids[0]),
            )
            if log_rows := cursor.fetchall():
                return log_rows[0][0], False
            start_time = time.monotonic()
            id_placeholders = ", ".join([placeholder] * len(ids))
            guard = guards.get(table, "1 = 1")
            key_column = key_columns.get(table, f"{table}_id")
            cursor.execute(
                f"DELETE FROM {table} WHERE {key_column} IN ({id_placeholders}) AND {guard}",
                ids,
            )
            deleted_count = cursor.rowcount
            elapsed_ms = round(1000 * (time.monotonic() - start_time))
            cursor.execute(
                "INSERT INTO purge_transaction_log (run, table_name, batch_start_id, batch_end_id,"
                f" records_deleted, execution_time_ms) VALUES ({', '.join([placeholder] * 6)})",
                (run_id, table, ids[0], ids[-1], deleted_count, elapsed_ms),
            )
            return deleted_count, True

        def process_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connection = connect()
            try:
                for record_batch in record_batches:
                    deleted_counts = []
                    for table, ids in zip(
                        record_batch["table_name"].to_pylist(), record_batch["row_ids"]
                    ):
                        deleted_count, is_new = delete_batch(
                            connection.cursor(), table, ids.as_py()
                        )
                        connection.commit()
                        deleted_counts.append(deleted_count)
                        time.sleep(
                            pause_by_table.get(table, default_pause) if is_new else 0
                        )
                    yield record_batch.append_column(
                        "records_deleted", pa.array(deleted_counts, pa.int64())
                    )
            except Exception:
                connection.rollback()
                raise
            finally:
                connection.close()

        return (
            batches_df.repartition(self.connections, "table_name", "batch")
            .select("table_name", "row_ids")
            .mapInArrow(
                process_partition,
                "table_name string, row_ids array<bigint>, records_deleted bigint",
            )
            .select(
                "table_name", F.size("row_ids").alias("rows_chosen"), "records_deleted"
            )
        )
