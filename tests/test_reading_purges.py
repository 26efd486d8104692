"""Tests for table state after reading purges, including crash recovery and reruns."""

import json
import time
from dataclasses import replace
from datetime import date, datetime

import pytest

from shelflife.errors import VerificationError
from shelflife.operators.frames import create_local_df
from shelflife.plans import readings, rehearsals
from shelflife.plans.execution import execute
from shelflife.plans.range_purge import (
    FORECAST_TABLE,
    plan_waves,
    purge_by_range,
    resume_purge,
)
from shelflife.policy import DEFAULT_POLICY
from shelflife.reports.progress import completion_estimate, post_purge_validation
from shelflife.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP
from tests.reads import written_plans
from tests.stops import (
    faulty_write,
    losing_first_attempts,
    reopen_warehouse,
    stop_at_write,
)

UNDER_THREE_YEARS_AGO = datetime(2023, 1, 1)
RETAINED_IDS = [2, 1500, 2500, 2600, 2700]
EXPECTED_RANGES = [(1, 1000, 2), (1001, 2000, 0), (2001, 2500, 1)]


def reading(reading_id, timestamp, guid=None):
    return {
        "reading_id": reading_id,
        "guid": guid,
        "date_imported": timestamp,
        "reading_date": timestamp,
    }


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        reading=[
            reading(1, OLD_TIMESTAMP, "unused"),
            reading(2, OLD_TIMESTAMP, "billed"),
            reading(1000, OLD_TIMESTAMP),
            reading(1500, None),
            reading(2001, UNDER_THREE_YEARS_AGO, "billed "),
            *(reading(n, RECENT_TIMESTAMP) for n in (2500, 2600, 2700)),
        ],
        sm_usage=[
            {"sm_usage_id": 1, "guid": "BILLED", "reading_id": 2},
            {"sm_usage_id": 2},
        ],
    )


@pytest.fixture
def report(tmp_path):
    path = tmp_path / "report.json"
    path.write_text(json.dumps({"reading_cutoff": 2500}))
    return str(path)


def get_remaining_ids(warehouse):
    return collect_sorted_values(
        reopen_warehouse(warehouse).table("reading"), "reading_id"
    )


def get_logged_ranges(warehouse):
    log_df = reopen_warehouse(warehouse).table("deletion_log")
    assert (
        log_df.select("log_id").distinct().count()
        == log_df.dropna().count()
        == log_df.count()
    )
    return collect_sorted_rows(
        log_df, "batch_start_id", "batch_end_id", "records_deleted"
    )


@pytest.mark.parametrize("last_written", ["reading", "deletion_log"])
def test_restarted_range_purge_logs_each_range_once(warehouse, report, last_written):
    with stop_at_write(last_written):
        purge_by_range(warehouse, report, confirm=True)
    assert len(get_remaining_ids(warehouse)) == 8 and get_logged_ranges(warehouse) == []
    assert (
        collect_sorted_rows(
            purge_by_range(reopen_warehouse(warehouse), report, confirm=True)
        )
        == EXPECTED_RANGES
    )
    assert resume_purge(reopen_warehouse(warehouse), report, confirm=True).count() == 0
    assert get_remaining_ids(warehouse) == RETAINED_IDS
    assert get_logged_ranges(warehouse) == EXPECTED_RANGES


def test_crash_preserves_committed_waves(warehouse, report):
    with stop_at_write("reading", occurrence=2):
        purge_by_range(warehouse, report, waves=3, confirm=True)
    assert get_remaining_ids(warehouse) == sorted([*RETAINED_IDS, 2001])
    assert get_logged_ranges(warehouse) == EXPECTED_RANGES[:2]
    ((ranges_left, records_left, seconds),) = collect_sorted_rows(
        reopen_warehouse(warehouse).table(FORECAST_TABLE)
    )
    assert (ranges_left, records_left) == (1, 1) and seconds > 0

    assert (
        collect_sorted_rows(
            purge_by_range(reopen_warehouse(warehouse), report, confirm=True)
        )
        == EXPECTED_RANGES[2:]
    )
    assert get_remaining_ids(warehouse) == RETAINED_IDS
    assert get_logged_ranges(warehouse) == EXPECTED_RANGES
    assert collect_sorted_rows(reopen_warehouse(warehouse).table(FORECAST_TABLE)) == [
        (0, 0, 0.0)
    ]


def test_partial_purge_logs_measured_execution_time(spark, warehouse, report):
    start_time = time.monotonic()
    purge_by_range(warehouse, report, up_to=2000, confirm=True)
    elapsed_seconds = time.monotonic() - start_time
    logged_ms = sum(
        collect_sorted_values(warehouse.table("deletion_log"), "execution_time_ms")
    )
    assert elapsed_seconds / 4 < logged_ms / 1000 < elapsed_seconds
    estimate = completion_estimate(spark, warehouse.folder).first()
    assert estimate.remaining_records == 1
    assert estimate.estimated_seconds == pytest.approx(logged_ms / 1000 / 2, abs=0.01)


def test_task_retries_do_not_duplicate_or_drop_rows(warehouse, report):
    with faulty_write("reading", losing_first_attempts):
        with faulty_write("deletion_log", losing_first_attempts):
            purge_by_range(warehouse, report, confirm=True)
    assert get_remaining_ids(warehouse) == RETAINED_IDS
    assert get_logged_ranges(warehouse) == EXPECTED_RANGES


def test_raising_cutoff_purges_remaining_expired_rows(warehouse, report, tmp_path):
    low_cutoff_report = tmp_path / "cautious.json"
    low_cutoff_report.write_text(json.dumps({"reading_cutoff": 1}))
    execute(warehouse, str(low_cutoff_report), target="reading", confirm=True)
    assert len(get_remaining_ids(warehouse)) == 7
    execute(warehouse, report, target="reading", confirm=True)
    assert get_remaining_ids(warehouse) == RETAINED_IDS


def test_purge_split_across_two_windows_passes_validation(spark, warehouse, report):
    purge_by_range(warehouse, report, up_to=1000, confirm=True)
    resumed_df = resume_purge(
        reopen_warehouse(warehouse), report, width=1000, confirm=True
    )
    assert collect_sorted_rows(resumed_df) == [(2001, 2500, 1, 3)]
    assert get_logged_ranges(warehouse) == EXPECTED_RANGES
    validation_df = post_purge_validation(spark, warehouse.folder)
    expected_zones = [("logged", 3, True), ("pending", 2, True), ("skipped", 0, True)]
    assert (
        collect_sorted_rows(validation_df, "id_zone", "readings", "passed")
        == expected_zones
    )


def test_retained_readings_are_unchanged(warehouse, report):
    expected = [
        row
        for row in collect_sorted_rows(warehouse.table("reading"))
        if row[0] in RETAINED_IDS
    ]
    readings.purge_by_id_link(warehouse, report, confirm=True)
    assert collect_sorted_rows(reopen_warehouse(warehouse).table("reading")) == expected


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda df: df.filter("reading_id <> 2600"), id="a row is lost"),
        pytest.param(
            lambda df: df.replace(2600, 1, "reading_id"), id="a chosen row stays"
        ),
    ],
)
def test_corrupted_write_is_not_published(warehouse, report, damage):
    with faulty_write("reading", damage), pytest.raises(VerificationError):
        readings.purge_by_id_link(warehouse, report, confirm=True)
    assert len(get_remaining_ids(warehouse)) == 8


def test_monthly_cleanup_is_idempotent(warehouse):
    run_log = collect_sorted_rows(
        readings.monthly_cleanup(warehouse, date(2024, 8, 1), confirm=True)
    )
    assert run_log == [(date(2024, 8, 1), date(2022, 8, 1), 2, 6, 0)]
    reopened = reopen_warehouse(warehouse)
    assert (
        collect_sorted_rows(
            readings.monthly_cleanup(reopened, date(2024, 8, 1), confirm=True)
        )
        == run_log
    )
    assert reopened.paths("reading") == warehouse.paths("reading")


def test_replayed_monthly_runs_scan_usage_once_and_match_separate_runs(
    spark, export_of, tmp_path
):
    run_dates = [date(2025, month, 1) for month in (5, 6, 7, 8)]
    may_timestamp = datetime(2023, 5, 20)
    usage_records = [
        ("EARLY", datetime(2025, 5, 31)),
        ("early", datetime(2025, 9, 1)),
        ("late", datetime(2025, 6, 1)),
        ("undated", None),
        ("future", datetime(2026, 1, 1)),
        (None, None),
    ]
    export_dir = export_of(
        reading=[
            reading(1, OLD_TIMESTAMP, "early"),
            reading(2, may_timestamp, "early"),
            *[reading(3, may_timestamp, "Late")] * 2,
            reading(4, may_timestamp, "undated"),
            reading(5, may_timestamp),
            reading(6, None, "unused"),
            reading(7, datetime(2023, 7, 1), "future"),
            reading(8, datetime(2023, 8, 1), "unused"),
        ],
        sm_usage=[
            {"sm_usage_id": n, "guid": guid, "created_on": created_on}
            for n, (guid, created_on) in enumerate(usage_records)
        ],
    )
    with written_plans() as plans:
        replayed_runs = collect_sorted_rows(
            rehearsals.monthly_reading_cleanup(spark, export_dir)
        )
    assert sum("created_on" in plan for plan in plans.values()) == 1
    assert [run[2:] for run in replayed_runs] == [
        (1, 8, 1),
        (3, 5, 2),
        (0, 5, 0),
        (1, 4, 1),
    ]

    baseline_warehouse = Warehouse(spark, tmp_path / "separate", export_dir)
    for run_date in run_dates:
        readings.monthly_cleanup(baseline_warehouse, run_date, confirm=True)
    assert (
        collect_sorted_rows(baseline_warehouse.table(readings.CLEANUP_RUNS))
        == replayed_runs
    )
    assert get_remaining_ids(baseline_warehouse) == [2, 4, 6, 8]


def test_restarted_archive_run_does_not_duplicate_rows(warehouse):
    original_rows = collect_sorted_rows(warehouse.table("reading"))
    with stop_at_write("reading"):
        readings.archive_and_purge(warehouse, confirm=True)
    for _ in range(2):
        readings.archive_and_purge(reopen_warehouse(warehouse), confirm=True)
    reopened = reopen_warehouse(warehouse)
    assert get_remaining_ids(reopened) == RETAINED_IDS
    assert (
        collect_sorted_rows(
            reopened.table("reading").union(reopened.table(readings.READING_ARCHIVE))
        )
        == original_rows
    )


def test_incomplete_archive_blocks_deletion(warehouse):
    with faulty_write(readings.READING_ARCHIVE, lambda df: df.filter("reading_id > 1")):
        with pytest.raises(VerificationError, match="not archived"):
            readings.archive_and_purge(warehouse, confirm=True)
    assert len(get_remaining_ids(warehouse)) == 8


def test_archiving_over_deletion_limit_is_refused(warehouse):
    strict_policy = replace(DEFAULT_POLICY, max_deletion_percent=37)
    yearly_summary_df = readings.archive_and_purge(
        warehouse, strict_policy, confirm=True
    )
    assert set(collect_sorted_rows(yearly_summary_df, "status", "rows_archived")) == {
        ("REFUSED", 0)
    }
    assert len(get_remaining_ids(warehouse)) == 8 and not warehouse.has(
        readings.READING_ARCHIVE
    )


def test_restored_reading_can_be_archived_again(warehouse):
    readings.archive_and_purge(warehouse, confirm=True)
    readings.restore_from_archive(
        warehouse, replace(DEFAULT_POLICY, reading_years=3), confirm=True
    )
    assert get_remaining_ids(warehouse) == sorted([*RETAINED_IDS, 2001])
    readings.archive_and_purge(warehouse, confirm=True)
    assert get_remaining_ids(warehouse) == RETAINED_IDS
    assert collect_sorted_values(
        warehouse.table(readings.READING_ARCHIVE), "reading_id"
    ) == [1, 1000, 2001]


@pytest.mark.parametrize(
    ("removed", "waves", "expected"),
    [
        ([5] * 300, 100, list(range(3, 301, 3))),
        ([0] * 90 + [10] * 10, 5, [92, 94, 96, 98, 100]),
        ([1000, 1, 1, 1, 1], 4, [1, 2, 3, 5]),
        ([1, 1, 1, 1, 1000], 4, [2, 3, 4, 5]),
        ([0, 0, 0], 100, [1, 2, 3]),
        ([], 2, []),
    ],
)
def test_plan_waves_splits_by_row_count_up_to_requested_number(
    spark, removed, waves, expected
):
    ranges_df = create_local_df(
        spark, enumerate(removed, 1), "batch_end_id long, records_deleted long"
    )
    _, wave_boundaries = plan_waves(ranges_df, waves)
    assert wave_boundaries == [(end, end, sum(removed[:end])) for end in expected]


def test_hundred_waves_can_span_maintenance_windows(warehouse_of, report):
    warehouse = warehouse_of(
        reading=[reading(n, OLD_TIMESTAMP) for n in range(1, 2001)]
    )
    logged_df = purge_by_range(
        warehouse, report, width=10, waves=100, stop_after=2, confirm=True
    )
    assert collect_sorted_values(logged_df, "batch_end_id") == [10, 20, 30, 40]
    assert collect_sorted_rows(
        warehouse.table(FORECAST_TABLE), "ranges_left", "records_left"
    ) == [(196, 1960)]
