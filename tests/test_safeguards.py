"""Tests that commands enforce the policy's deletion limit and backup requirement."""

import inspect
import json
import logging
from shutil import copyfile, copytree, ignore_patterns

import pytest
from pyspark.sql.functions import expr

from shelflife import cli
from shelflife.errors import (
    BackupRequired,
    InputError,
    LimitExceeded,
    VerificationError,
)
from shelflife.plans import rehearsals
from shelflife.plans.backup import back_up, restore_backup
from shelflife.plans.copy_table import migrate_copy_rows
from shelflife.plans.invoices import purge_lines_by_due_date
from shelflife.plans.line_archive import tier_lines
from shelflife.plans.safeguards import safeguards
from shelflife.plans.side_tables import purge_side_tables
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.reports.purge_review import deletion_limit_gate
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.text_dump import TextDump
from tests.commands import get_confirmation_options, run
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side
from tests.stops import reopen_warehouse

APPEND_ONLY_COMMANDS = (
    """audit-trial load-text-dates migrate-copy restore-contacts restore-invoices
    restore-readings restore-residents review-cutoffs stage-accounts stage-communities
    stage-readings undo-for-residents undo-run update-cutoffs""".split()
)


@pytest.fixture
def logs(warehouse_of):
    """Create a warehouse with exactly half its rows expired, which the default limit allows."""
    timestamps = (OLD_TIMESTAMP, RECENT_TIMESTAMP)
    return warehouse_of(
        side_record=[side("log", n, record_date=ts) for n, ts in enumerate(timestamps)]
    )


def test_every_write_command_is_guarded_or_append_only():
    parameters = {
        name: inspect.signature(job).parameters for name, job in cli.COMMANDS.items()
    }
    write_commands = {name for name in parameters if "confirm" in parameters[name]}
    self_guarded_commands = {"execute", "execute-plan", "full"}
    assert all(
        {"backup_folder", "policy"} <= parameters[name].keys()
        for name in self_guarded_commands
    )
    assert self_guarded_commands - cli.APPROVAL_REQUIRED_COMMANDS == {"execute-plan"}
    assert (
        sorted(write_commands - self_guarded_commands - cli.GUARDED_COMMANDS.keys())
        == APPEND_ONLY_COMMANDS
    )
    assert all(
        {"warehouse", "policy"} <= parameters[name].keys()
        for name in cli.GUARDED_COMMANDS
    )


@pytest.mark.parametrize(
    "command",
    [
        "purge-readings",
        "purge-inactive-accounts",
        "purge-side-tables",
        "tier-invoice-lines",
    ],
)
def test_command_over_deletion_limit_deletes_nothing(
    tangled_warehouse, tmp_path, capsys, command
):
    (tmp_path / "policy.toml").write_text(
        "max_deletion_percent = 0\nrequire_backup = false"
    )
    (tmp_path / "report.json").write_text('{"reading_cutoff": 9000000000000}')
    options = [
        "--export",
        tangled_warehouse.export.folder,
        "--warehouse",
        tangled_warehouse.folder,
    ]
    if command == "purge-readings":
        options += ["--report", f"{tmp_path}/report.json"]
    args = [command, *options, "--policy", f"{tmp_path}/policy.toml"]
    assert run(*args, *get_confirmation_options(capsys, *args)) == 1
    assert "over 0 percent" in capsys.readouterr().err
    reopened = reopen_warehouse(tangled_warehouse)
    assert all(
        reopened.paths(name) == [reopened.export.path(name)] for name in TABLE_SCHEMAS
    )


def test_required_backup_is_taken_before_deletion(spark, logs, tmp_path):
    with safeguards(logs, DEFAULT_POLICY), pytest.raises(BackupRequired):
        purge_side_tables(logs, confirm=True)
    assert logs.table("side_record").count() == 2
    with safeguards(logs, DEFAULT_POLICY, f"{tmp_path}/backup"):
        purge_side_tables(logs, confirm=True)
    assert logs.table("side_record").count() == 1
    assert TextDump(spark, f"{tmp_path}/backup").table("side_record").count() == 2


def test_backup_of_other_tables_or_rows_is_rejected(logs, tmp_path):
    back_up(logs, f"{tmp_path}/contacts", ["contact"])
    with safeguards(logs, DEFAULT_POLICY, f"{tmp_path}/contacts"):
        with pytest.raises(BackupRequired, match="lacks side_record"):
            purge_side_tables(logs, confirm=True)
    with logs.change(confirm=False) as dry_run_change:
        dry_run_change.replace(
            "side_record", logs.table("side_record").filter("record_id = 1")
        )
        back_up(dry_run_change, f"{tmp_path}/other", ["side_record"])
    with safeguards(logs, DEFAULT_POLICY, f"{tmp_path}/other"), pytest.raises(
        VerificationError
    ):
        purge_side_tables(logs, confirm=True)


def test_archived_lines_do_not_count_toward_deletion_limit(warehouse_of):
    archivable_timestamp = RECENT_TIMESTAMP.replace(year=2020)
    timestamps = enumerate(
        [OLD_TIMESTAMP, archivable_timestamp, archivable_timestamp, RECENT_TIMESTAMP]
    )
    lines = [{"invoice_detail_id": n, "created_date": ts} for n, ts in timestamps]
    warehouse = warehouse_of(invoice_detail=lines)
    with safeguards(warehouse, Policy(require_backup=False)):
        tier_lines(warehouse, confirm=True)
    assert collect_sorted_values(
        warehouse.table("invoice_detail"), "invoice_detail_id"
    ) == [3]


def test_deletion_limit_gate_and_full_cleanup_report_refusal(spark, export_of):
    timestamps = enumerate([OLD_TIMESTAMP, OLD_TIMESTAMP, RECENT_TIMESTAMP], start=1)
    readings = [
        {"reading_id": n, "reading_date": ts, "date_imported": ts}
        for n, ts in timestamps
    ]
    export_dir = export_of(reading=readings)
    (result,) = deletion_limit_gate(
        spark, export_dir, purges=["purge_all_targets"]
    ).collect()
    assert (result.rows_to_delete, str(result.percentage), result.status) == (
        2,
        "66.67",
        "REFUSED",
    )
    assert ("reading", 0, 3, "REFUSED") in collect_sorted_rows(
        rehearsals.full_cleanup(spark, export_dir)
    )
    with pytest.raises(InputError, match="must be among"):
        deletion_limit_gate(spark, export_dir, purges=["purge_everything"])


def test_cutoff_requiring_review_is_used_with_warning(spark, tmp_path, caplog):
    cutoffs = {
        "reading": {"cutoff_id": 1, "is_safe": True},
        "contact": {"cutoff_id": 2},
    }
    report = tmp_path / "report.json"
    report.write_text(
        json.dumps({"cutoffs": cutoffs, "safety_status": "REQUIRES_REVIEW"})
    )
    with caplog.at_level(logging.WARNING, "shelflife"):
        assert [
            read_cutoff(spark, str(report), table, OLD_TIMESTAMP) for table in cutoffs
        ] == [1, 2]
    (warning,) = caplog.messages
    assert "REQUIRES_REVIEW" in warning and "contact" in warning


def _overwrite_with_zeros(file):
    file.write_bytes(bytes(file.stat().st_size))


# All corruption cases are synthetic.
CORRUPTION_CASES = {
    "overwritten": (_overwrite_with_zeros, "damaged"),
    "cut short": (lambda file: file.write_bytes(b""), "missing or unreadable"),
    "doubled": (
        lambda file: copyfile(file, file.with_name("part-9.json.gz")),
        "not in the inv",
    ),
}


@pytest.mark.parametrize("damage", CORRUPTION_CASES)
def test_backup_corrupted_after_first_use_blocks_purge_and_restore(
    logs, tmp_path, damage
):
    corrupt_file, expected_error = CORRUPTION_CASES[damage]
    with safeguards(logs, DEFAULT_POLICY, f"{tmp_path}/backup"):
        purge_side_tables(logs, Policy(side_table_years={"log": 99}), confirm=True)
        corrupt_file(*tmp_path.glob("backup/side_record/part-*"))
        with pytest.raises(VerificationError, match=expected_error):
            purge_side_tables(logs, confirm=True)
    assert reopen_warehouse(logs).table("side_record").count() == 2
    with pytest.raises(VerificationError, match=expected_error):
        restore_backup(logs.spark, f"{tmp_path}/backup", f"{tmp_path}/restored")


def test_copied_backup_is_verified_by_file_content(spark, logs, tmp_path):
    back_up(logs, f"{tmp_path}/backup", ["side_record"])
    copytree(tmp_path / "backup", tmp_path / "copy", ignore=ignore_patterns("*.crc"))
    backup_copy = TextDump(spark, f"{tmp_path}/copy")
    assert backup_copy.damaged_files().isEmpty()
    (file,) = tmp_path.glob("copy/side_record/part-*")
    _overwrite_with_zeros(file)
    assert collect_sorted_rows(backup_copy.damaged_files()) == [
        (f"side_record/{file.name}", "changed")
    ]


@pytest.mark.parametrize(
    "newer", ["record_id + 2 AS record_id", "'edited' AS body_text"]
)
def test_backup_must_contain_current_version_of_rows_to_delete(logs, tmp_path, newer):
    back_up(logs, f"{tmp_path}/backup", ["side_record"])
    with logs.change() as change:
        expression, column = newer.split(" AS ")
        change.replace(
            "side_record",
            logs.table("side_record").withColumn(column, expr(expression)),
        )
    with safeguards(logs, DEFAULT_POLICY, f"{tmp_path}/backup"):
        with pytest.raises(
            VerificationError, match="lacks 1 rows that are about to go"
        ):
            purge_side_tables(logs, confirm=True)
    assert reopen_warehouse(logs).table("side_record").count() == 2


def test_pre_migration_backup_does_not_cover_migrated_rows(warehouse_of, tmp_path):
    main_table = "subscription_invoice_detail"
    warehouse = warehouse_of(
        side_record=[side("invoice", 1)],
        sm_bill=[
            {"sm_bill_id": 1, "invoice_id": 1, "payment_due_date": str(OLD_TIMESTAMP)}
        ],
        invoice_detail=[{"invoice_detail_id": n, "invoice_id": n} for n in (1, 2)],
        subscription_invoice_detail=[{f"{main_table}_id": 1}],
        subscription_invoice_detail_1=[{f"{main_table}_id": 2, "invoice_detail_id": 1}],
    )
    back_up(warehouse, f"{tmp_path}/backup", ["invoice_detail", main_table])
    migrate_copy_rows(warehouse, confirm=True)
    with safeguards(warehouse, DEFAULT_POLICY, f"{tmp_path}/backup"):
        with pytest.raises(VerificationError, match="lacks"):
            purge_lines_by_due_date(warehouse, confirm=True)
    assert reopen_warehouse(warehouse).table(main_table).count() == 2


def test_deletion_limit_applies_to_second_job_in_same_context(logs):
    with safeguards(logs, Policy(require_backup=False)):
        purge_side_tables(logs, confirm=True)
        with pytest.raises(LimitExceeded):
            purge_side_tables(logs, Policy(side_table_years={"log": 0}), confirm=True)
