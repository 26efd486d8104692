"""Test that execution requires a matching saved dry run and uses the configured batch sizes."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from shelflife.errors import BackupRequired, DryRunRequired, VerificationError
from shelflife.plans.approved_plan import BATCH_LOG, execute_plan, save_dry_run
from shelflife.plans.backup import back_up
from shelflife.policy import Policy
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, write_rows
from tests.reads import written_plans
from tests.stops import reopen_warehouse, stop_at_write

AFFECTED_TABLES = ("reading", "tenant", "contact")
POLICY = Policy(batch_sizes={"reading": 2, "tenant": 1})
NO_BACKUP_POLICY = replace(POLICY, require_backup=False)
EXPECTED_BATCHES = [
    (1, "reading", 2, -1, 0, 2, 9),
    (2, "reading", 2, 1, 2, 2, 7),
    (3, "reading", 2, 3, 3, 1, 6),
    (4, "tenant", 1, 7, 7, 1, 1),
    (5, "contact", 10_000, 1, 1, 1, 1),
]


@pytest.fixture
def warehouse(warehouse_of):
    timestamps = {
        n: OLD_TIMESTAMP if n < 4 else RECENT_TIMESTAMP for n in range(-1, 10)
    }
    return warehouse_of(
        reading=[
            {"reading_id": n, "date_imported": timestamp}
            for n, timestamp in timestamps.items()
        ],
        contact=[{"contact_id": 1}, {"contact_id": 2}],
        tenant=[
            {"tenant_id": 7, "contact_id": 1, "to_date": str(OLD_TIMESTAMP)},
            {"tenant_id": 8},
        ],
    )


@pytest.fixture
def report_of(tmp_path):
    def write_report(cutoff):
        (tmp_path / f"{cutoff}.json").write_text(json.dumps({"reading_cutoff": cutoff}))
        return f"{tmp_path}/{cutoff}.json"

    return write_report


def is_unmodified(warehouse):
    return all(
        reopen_warehouse(warehouse).paths(name) == [warehouse.export.path(name)]
        for name in AFFECTED_TABLES
    )


def test_restart_reverifies_backup_and_logs_each_batch_once(
    warehouse, report_of, tmp_path
):
    def run_plan():
        options = {"backup_folder": f"{tmp_path}/backup", "waves": 2, "confirm": True}
        return execute_plan(
            reopen_warehouse(warehouse), report_of(4), POLICY, **options
        )

    save_dry_run(warehouse, report_of(4), POLICY)
    assert (
        collect_sorted_rows(execute_plan(warehouse, report_of(4), POLICY))
        == EXPECTED_BATCHES
    )
    with pytest.raises(BackupRequired, match="missing"):
        run_plan()
    assert is_unmodified(warehouse)

    back_up(warehouse, f"{tmp_path}/backup", AFFECTED_TABLES)
    with stop_at_write(BATCH_LOG, occurrence=2):
        run_plan()
    assert collect_sorted_values(
        reopen_warehouse(warehouse).table("reading"), "reading_id"
    ) == list(range(1, 10))

    # Simulate a corrupt backup file.
    (backup_file,) = (tmp_path / "backup").glob("contact/part-*")
    original_bytes = backup_file.read_bytes()
    backup_file.write_bytes(original_bytes[::-1])
    with pytest.raises(VerificationError, match="damaged"):
        run_plan()
    backup_file.write_bytes(original_bytes)

    assert (
        collect_sorted_rows(run_plan())
        == collect_sorted_rows(run_plan())
        == EXPECTED_BATCHES
    )
    expected_remaining = [
        ("contact", 2),
        *(("reading", n) for n in range(4, 10)),
        ("tenant", 8),
    ]
    assert (
        collect_sorted_rows(reopen_warehouse(warehouse).row_ids(AFFECTED_TABLES))
        == expected_remaining
    )
    assert reopen_warehouse(warehouse).table(BATCH_LOG).dropna().count() == len(
        EXPECTED_BATCHES
    )


def test_batch_summary_is_computed_once_for_all_steps(warehouse, report_of):
    save_dry_run(warehouse, report_of(4), NO_BACKUP_POLICY)
    with written_plans() as plans:
        batch_log_df = execute_plan(
            warehouse, report_of(4), NO_BACKUP_POLICY, waves=2, confirm=True
        )
    assert collect_sorted_rows(batch_log_df) == EXPECTED_BATCHES
    assert sum(f"/{BATCH_LOG}/" in folder for folder in plans) == 4
    assert sum("max(rank" in plan for plan in plans.values()) == 1


def test_requires_dry_run_with_matching_tables_and_cutoffs(warehouse, report_of):
    def assert_dry_run_required(cutoff=4, policy=NO_BACKUP_POLICY):
        with pytest.raises(DryRunRequired):
            execute_plan(
                reopen_warehouse(warehouse), report_of(cutoff), policy, confirm=True
            )

    assert_dry_run_required()
    save_dry_run(warehouse, report_of(4), NO_BACKUP_POLICY)
    assert_dry_run_required(cutoff=3)
    assert_dry_run_required(policy=replace(NO_BACKUP_POLICY, account_years=20))
    usage_path = Path(warehouse.export.path("sm_usage").removeprefix("file:"))
    write_rows(usage_path, "sm_usage", [{"sm_usage_id": 1}])
    assert_dry_run_required()

    warehouse = reopen_warehouse(warehouse)
    save_dry_run(warehouse, report_of(4), NO_BACKUP_POLICY)
    with warehouse.change() as transaction:
        transaction.append("sm_usage", warehouse.table("sm_usage"))
    assert_dry_run_required()
    assert is_unmodified(warehouse)


def test_deletion_limit_applies_when_dry_run_is_not_required(warehouse, report_of):
    no_dry_run_policy = replace(NO_BACKUP_POLICY, require_dry_run=False)
    assert (
        collect_sorted_rows(execute_plan(warehouse, report_of(4), no_dry_run_policy))
        == EXPECTED_BATCHES
    )
    strict_policy = replace(no_dry_run_policy, max_deletion_percent=49)
    assert (
        execute_plan(warehouse, report_of(4), strict_policy, confirm=True).collect()
        == []
    )
    assert is_unmodified(warehouse)
