"""Tests that purged tables are partitioned and later purges rewrite only affected partitions."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from shelflife.errors import VerificationError
from shelflife.plans import removal
from shelflife.plans.execution import execute
from shelflife.plans.readings import monthly_cleanup
from shelflife.plans.storage import compact_tables
from shelflife.sources.layout import PARTITION_COLUMN
from shelflife.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import OLD_TIMESTAMP, side, write_rows
from tests.stops import faulty_write, reopen_warehouse

IMPORT_TIMESTAMPS = [datetime(2023, 4, 1) + timedelta(hours=n) for n in range(10_000)]


@pytest.fixture
def cleaned_in_may(warehouse_of):
    readings = [
        {"reading_id": n, "date_imported": ts} for n, ts in enumerate(IMPORT_TIMESTAMPS)
    ]
    warehouse = warehouse_of(reading=readings)
    monthly_cleanup(warehouse, date(2025, 5, 1), confirm=True)
    return reopen_warehouse(warehouse)


def assert_purged_until_june(warehouse):
    retained_ids = [
        n for n, ts in enumerate(IMPORT_TIMESTAMPS) if ts >= datetime(2023, 6, 1)
    ]
    assert (
        collect_sorted_values(
            reopen_warehouse(warehouse).table("reading"), "reading_id"
        )
        == retained_ids
    )


@pytest.mark.parametrize("broadcast_rows", [0, removal.BROADCAST_ROWS])
def test_next_monthly_cleanup_rewrites_one_id_range_partition(
    cleaned_in_may, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(removal, "BROADCAST_ROWS", broadcast_rows)
    oldest_path, *other_paths = cleaned_in_may.paths("reading")
    monthly_cleanup(cleaned_in_may, date(2025, 6, 1), confirm=True)
    assert len(other_paths) == 2 and cleaned_in_may.paths("reading")[:-1] == other_paths
    assert cleaned_in_may.superseded() == [oldest_path]
    assert_purged_until_june(cleaned_in_may)


def test_cleanup_purges_compacted_and_appended_rows(cleaned_in_may):
    compact_tables(cleaned_in_may, ["reading"])
    newest_path = cleaned_in_may.paths("reading")[-1]
    with cleaned_in_may.change() as change:
        change.append(
            "reading", cleaned_in_may.export.table("reading").filter("reading_id < 9")
        )
    monthly_cleanup(cleaned_in_may, date(2025, 6, 1), confirm=True)
    assert newest_path in cleaned_in_may.paths("reading")
    assert_purged_until_june(cleaned_in_may)


def test_partial_rewrite_is_verified_after_write(cleaned_in_may):
    with faulty_write("reading", lambda df: df.filter("reading_id <> 1500")):
        with pytest.raises(VerificationError):
            monthly_cleanup(cleaned_in_may, date(2025, 6, 1), confirm=True)


def test_second_contact_phase_rewrites_only_affected_partitions(warehouse_of, tmp_path):
    closed_fields = {"contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP}
    unrelated_rows = [
        ("", 1),
        ("a/b=c*", 1),
        ("bank", 2),
        ("log", 1),
        ("subscription", 2),
    ]
    warehouse = warehouse_of(
        contact=[
            {"contact_id": n, "object_type_id": n, **closed_fields} for n in (49, 94)
        ],
        side_record=[
            side("bank", 1, contact_id=49),
            side("subscription", 1, contact_id=94),
            *(side(*row) for row in unrelated_rows),
        ],
    )
    report_path = tmp_path / "report.json"
    report_path.write_text('{"contact_cutoff": 94}')
    execute(warehouse, str(report_path), target="community", confirm=True)
    paths_before = set(warehouse.paths("side_record"))
    execute(warehouse, str(report_path), target="contact", confirm=True)
    (replaced_path,) = paths_before - set(warehouse.paths("side_record"))
    assert replaced_path.endswith(f"{PARTITION_COLUMN}=subscription")
    assert (
        collect_sorted_rows(
            reopen_warehouse(warehouse).row_ids(["side_record", "contact"])
        )
        == unrelated_rows
    )


def test_purge_scans_only_rewritten_partition(cleaned_in_may, spark):
    _, *other_paths = cleaned_in_may.paths("reading")
    # Corrupt the other partitions so that any scan of them would fail.
    for file in (file for path in other_paths for file in Path(path).glob("*.parquet")):
        file.write_bytes(bytes(file.stat().st_size))
    ledger_df = spark.range(800, 900).selectExpr(
        "'reading' AS table_name", "id AS row_id"
    )
    with cleaned_in_may.change() as change:
        counts_df = removal.remove(change, "test", ledger_df, ["reading"])
    assert collect_sorted_rows(counts_df) == [
        ("reading", 100, len(IMPORT_TIMESTAMPS) - 30 * 24 - 100)
    ]


@pytest.mark.parametrize("export_files", [1, 8])
@pytest.mark.parametrize(("coalescing", "extra_files"), [("true", 2), ("false", 42)])
def test_large_purge_writes_few_files_per_partition(
    spark, tmp_path, settings, monkeypatch, export_files, coalescing, extra_files
):
    monkeypatch.setattr(removal, "BROADCAST_ROWS", 0)
    settings({"spark.sql.shuffle.partitions": "40"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": coalescing})
    # With multiple files, ids are interleaved so that each file spans the full id range.
    for file_index in range(export_files):
        rows = ({"reading_id": n} for n in range(file_index, 90_000, export_files))
        write_rows(
            tmp_path / f"export/reading.parquet/{file_index}.parquet", "reading", rows
        )
    warehouse = Warehouse(spark, tmp_path / "warehouse", tmp_path / "export")
    ledger_df = spark.range(0, 80_000, 4).selectExpr(
        "'reading' AS table_name", "id AS row_id"
    )
    with warehouse.change() as change:
        removal.remove(change, "test", ledger_df, ["reading"])
    retained_df = warehouse.table("reading")
    num_partitions = len(warehouse.paths("reading"))
    assert (
        num_partitions == 7
        and len(retained_df.inputFiles()) <= num_partitions + extra_files
    )
    assert collect_sorted_values(retained_df, "reading_id") == [
        n for n in range(90_000) if n % 4 or n >= 80_000
    ]
