"""Fault injection helpers that simulate job crashes, corrupt writes and task failures."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelflife.sources.warehouse import Transaction, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_write(table: str, occurrence: int = 1):
    """Inject and expect a crash right after write number ``occurrence`` to ``table``."""
    original_write = Transaction._write
    written_tables = []

    def write_then_crash(transaction, name, *args):
        version = original_write(transaction, name, *args)
        written_tables.append(name)
        if name == table and written_tables.count(table) == occurrence:
            raise SimulatedCrash
        return version

    with mock.patch.object(Transaction, "_write", write_then_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextmanager
def faulty_write(table: str, damage):
    """Apply ``damage`` to each DataFrame before it is written to ``table``."""
    original_write = Transaction._write

    def write_corrupted(transaction, name, rows, *args):
        return original_write(
            transaction, name, damage(rows) if name == table else rows, *args
        )

    with mock.patch.object(Transaction, "_write", write_corrupted):
        yield


def losing_first_attempts(rows: DataFrame) -> DataFrame:
    """Return a pass-through DataFrame whose tasks fail at the end of their first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return rows.mapInArrow(fail_first_attempt, rows.schema)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from storage to simulate a process restart."""
    return Warehouse(warehouse.spark, warehouse.folder, warehouse.export.folder)
