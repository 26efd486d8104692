"""Tests for the cutoff report, the stored cutoff tables and staging."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflife.errors import InputError
from shelflife.plans import cutoffs, staging
from shelflife.policy import DEFAULT_POLICY
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.tables import Export
from tests.comparison import collect_sorted_rows
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP
from tests.stops import reopen_warehouse, stop_at_write

HORIZON = DEFAULT_POLICY.reading_horizon


@pytest.fixture
def report_path(tmp_path) -> str:
    return str(tmp_path / "report.json")


def test_report_is_single_nested_json_document(spark, export_of, report_path):
    readings = [
        {"reading_id": -1, "date_imported": OLD_TIMESTAMP},
        {"reading_id": 0, "date_imported": HORIZON},
    ]
    contacts = [
        {"contact_id": 1, "last_updated_on": RECENT_TIMESTAMP},
        {
            "contact_id": 2,
            "contact_type_id": 3,
            "company_name": "zy",
            "last_updated_on": OLD_TIMESTAMP,
        },
    ]
    column_size = {"table_name": "reading", "column_name": "guid", "data_bytes": 2**19}
    export_dir = export_of(
        reading=readings, contact=contacts, data_dictionary=[column_size]
    )
    cutoffs.identify_cutoffs(Export(spark, export_dir), report_path)

    report = json.loads(Path(report_path).read_text())
    assert datetime.fromisoformat(report["generated_at"])
    assert report["safety_status"] == "REQUIRES_REVIEW"
    assert report["cutoffs"]["contact"]["estimated_deletions"] == 1
    assert report["cutoffs"]["reading"]["estimated_deletions"] == 1
    stats = report["table_stats"]
    assert stats.keys() == set(cutoffs.PROFILED_TABLES)
    assert stats["reading"] == {"rows": 2, "data_mb": 1, "index_mb": 0, "total_mb": 1}
    assert read_cutoff(spark, report_path, "reading", HORIZON) == 0


def test_cutoff_is_none_without_recent_readings(spark, export_of, report_path):
    export_dir = export_of(reading=[{"reading_id": 1, "date_imported": OLD_TIMESTAMP}])
    cutoffs.save_cutoffs(Export(spark, export_dir), report_path)
    assert read_cutoff(spark, report_path, "reading", HORIZON) is None


def test_failed_job_writes_no_report(spark, export_of, report_path):
    export_dir = export_of()
    pq.write_table(pa.table({"sm_usage_id": [1]}), f"{export_dir}/sm_usage.parquet")
    with pytest.raises(InputError, match="guid is missing"):
        cutoffs.identify_cutoffs(Export(spark, export_dir), report_path)
    assert not Path(report_path).exists()


def test_existing_report_is_not_overwritten(spark, empty_export, report_path):
    Path(report_path).write_text("approved")
    with pytest.raises(InputError, match="exists already"):
        cutoffs.identify_cutoffs(Export(spark, empty_export), report_path)
    assert Path(report_path).read_text() == "approved"


@pytest.mark.parametrize(
    "report",
    [{"reading_cutoff": 2**33}, {"cutoffs": {"reading": {"cutoff_id": 2**33}}}],
)
def test_reads_flat_and_nested_reports(spark, report_path, report):
    Path(report_path).write_text(json.dumps(report))
    assert read_cutoff(spark, report_path, "reading", HORIZON) == 2**33


# The invalid reports are synthetic test data.
@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        '{"reading_cutoff": 12',
        '{"reading_cutoff": "twelve"}',
        '{"contact_cutoff": 12}',
        '[{"reading_cutoff": 1}, {"reading_cutoff": 2}]',
        '{"cutoffs": {"reading": {"cutoff_id": "twelve"}}}',
        '{"cutoffs": {"reading": {"cutoff": 12}}}',
        '{"cutoffs": {"reading": {"cutoff_id": 12, "cutoff_date": "2024-08-01T00:00:00"}}}',
    ],
)
def test_rejects_missing_or_invalid_report(spark, report_path, text):
    if text is not None:
        Path(report_path).write_text(text)
    with pytest.raises(InputError):
        read_cutoff(spark, report_path, "reading", HORIZON)


def test_schedule_upsert_is_atomic_and_idempotent(tangled_warehouse):
    july_policy = DEFAULT_POLICY.on(date(2025, 7, 1))
    expected = collect_sorted_rows(
        cutoffs.update_cutoff_schedule(tangled_warehouse, july_policy, confirm=True)
    )
    with stop_at_write(cutoffs.CUTOFF_SCHEDULE):
        cutoffs.update_cutoff_schedule(tangled_warehouse, confirm=True)
    restarted = reopen_warehouse(tangled_warehouse)
    assert collect_sorted_rows(restarted.table(cutoffs.CUTOFF_SCHEDULE)) == expected
    rerun_df = cutoffs.update_cutoff_schedule(
        restarted, july_policy, names=["log"], confirm=True
    )
    assert collect_sorted_rows(rerun_df) == expected


def test_restaging_overwrites_staged_rows(tangled_warehouse):
    first_count = staging.stage_old_readings(tangled_warehouse, confirm=True).count()
    extended_policy = replace(DEFAULT_POLICY, reading_years=3)
    second_count = staging.stage_old_readings(
        tangled_warehouse, extended_policy, confirm=True
    ).count()
    staged_df = reopen_warehouse(tangled_warehouse).table(staging.STAGED_READINGS)
    assert 0 < second_count < first_count
    assert staged_df.dropna(subset="created_at").count() == second_count
