"""Tests that contacts and their dependent rows are purged atomically."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest

from shelflife.errors import InputError, LimitExceeded, VerificationError
from shelflife.plans import contacts, execution
from shelflife.plans.audit import audit_purges
from shelflife.plans.cutoffs import save_cutoffs
from shelflife.plans.removal import PURGE_LOG
from shelflife.policy import DEFAULT_POLICY
from shelflife.sources.text_dump import TextDump
from shelflife.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side
from tests.stops import reopen_warehouse, stop_at_write

ACCOUNT_TABLES = ("contact", "tenant", "side_record", "invoice_detail")
MOVE_OUT_DATE = "2012-03-04 00:00:00"

# Rows retained after purging `accounts`: account 2, and rows that only share an id with account 1.
RETAINED_ROW_IDS = [
    ("contact", 2),
    ("email", 2),
    ("email_attachment", 2),
    ("invoice", 2),
    ("invoice_detail", 2),
    ("journal_entry", 2),
    ("tenant", 2),
]


@pytest.fixture
def accounts(warehouse_of):
    """Build a warehouse where account 1 is inactive by both rules and 2 has a recent invoice."""
    recent_posting = {
        "parent_table": "journal_entry",
        "parent_id": 2,
        "record_date": RECENT_TIMESTAMP,
    }
    return warehouse_of(
        contact=[{"contact_id": n} for n in (1, 2)],
        tenant=[
            {"tenant_id": n, "contact_id": n, "to_date": MOVE_OUT_DATE} for n in (1, 2)
        ],
        side_record=[
            side("email", 1, object_type_id=1, object_id=1),
            side("email", 2, object_type_id=71, object_id=1),
            side("email_attachment", 1, parent_table="email", parent_id=1),
            side("email_attachment", 2, parent_table="batch", parent_id=1),
            side(
                "invoice", 1, object_type_id=1, object_id=1, record_date=OLD_TIMESTAMP
            ),
            side("invoice", 2, object_type_id=1, object_id=2, **recent_posting),
            side("journal_entry", 2, record_date=RECENT_TIMESTAMP),
        ],
        invoice_detail=[{"invoice_detail_id": n, "invoice_id": n} for n in (1, 2)],
    )


def get_remaining_row_ids(warehouse, table_names=ACCOUNT_TABLES):
    return collect_sorted_rows(reopen_warehouse(warehouse).row_ids(table_names))


@pytest.mark.parametrize(
    "purge",
    [
        contacts.purge_inactive_accounts,
        contacts.purge_staged_accounts,
        contacts.resume_account_purge,
    ],
)
def test_account_purge_is_atomic_and_idempotent(accounts, purge):
    initial_row_ids = get_remaining_row_ids(accounts)
    with stop_at_write("invoice_detail"):
        purge(accounts, confirm=True)
    assert get_remaining_row_ids(accounts) == initial_row_ids
    purge(reopen_warehouse(accounts), confirm=True)
    assert get_remaining_row_ids(accounts) == RETAINED_ROW_IDS

    assert all(
        collect_sorted_values(audit_purges(reopen_warehouse(accounts)), "passed")
    )
    paths_before_rerun = sorted(Path(accounts.folder).rglob("*"))
    purge(reopen_warehouse(accounts), confirm=True)
    assert sorted(Path(accounts.folder).rglob("*")) == paths_before_rerun


def test_shared_write_logs_execution_time_once(accounts):
    contacts.purge_staged_accounts(accounts, confirm=True)
    timed_tables = collect_sorted_values(
        accounts.table(PURGE_LOG).filter("execution_time_ms > 0"), "table_name"
    )
    assert timed_tables == ["contact", "email_attachment", "invoice_detail", "tenant"]


def test_purging_parents_first_leaves_no_orphans(accounts):
    for table in ("tenant", "email"):
        counts_df = contacts.purge_inactive_accounts(
            reopen_warehouse(accounts), only=table, confirm=True
        )
        assert collect_sorted_rows(
            counts_df, "table_name", "rows_deleted", "rows_retained"
        ) == [(table, 1, 1)]
    contacts.purge_inactive_accounts(reopen_warehouse(accounts), confirm=True)
    assert get_remaining_row_ids(accounts) == RETAINED_ROW_IDS
    assert reopen_warehouse(accounts).table(PURGE_LOG).dropna().count() == 8


def test_counts_exclude_rows_deleted_by_another_purge(accounts):
    contacts.purge_inactive_accounts(accounts, only="email_attachment", confirm=True)
    contacts.purge_staged_accounts(accounts, confirm=True)
    counts_df = contacts.purge_inactive_accounts(accounts, confirm=True)
    assert collect_sorted_values(
        counts_df.filter("rows_deleted > 0"), "table_name"
    ) == ["email_attachment"]
    assert get_remaining_row_ids(accounts) == RETAINED_ROW_IDS


def test_audit_detects_unlogged_deletes_and_modified_rows(accounts):
    with accounts.change() as change:
        change.replace("contact", accounts.table("contact").filter("contact_id = 1"))
        change.replace("tenant", accounts.table("tenant").replace(MOVE_OUT_DATE, None))
    failed_df = audit_purges(accounts).filter("NOT passed")
    actual = collect_sorted_rows(failed_df, "table_name", "rows_gone", "rows_changed")
    assert actual == [("contact", 1, 0), ("tenant", 0, 2)]


def test_rejects_unknown_table_or_target(accounts):
    with pytest.raises(InputError, match="not one of"):
        contacts.purge_inactive_accounts(accounts, only="reading")
    with pytest.raises(InputError, match="target"):
        execution.execute(accounts, "unused", target="tenant")


def test_verification_catches_legal_hold_missed_by_community_rule(
    warehouse_of, monkeypatch
):
    hold_attributes = [{"attribute_type": "legal hold", "val_integer": 1}]
    warehouse = warehouse_of(
        contact=[{"contact_id": 1, "object_type_id": 49, "object_id": 7}],
        community_logical_unit=[
            {"logical_unit_id": 7, "unit_attributes": hold_attributes}
        ],
    )
    monkeypatch.setattr(
        contacts, "closed_communities", lambda tables, _: tables.table("contact")
    )
    with pytest.raises(VerificationError, match="legal hold"):
        contacts.purge_closed_communities(warehouse, confirm=True)
    assert get_remaining_row_ids(warehouse) == [("contact", 1)]


@pytest.mark.parametrize(("code", "warnings"), [(1, 0), (8, 1)])
def test_warns_on_unexpected_contact_type_code(warehouse_of, caplog, code, warnings):
    codes = [{"code": code, "code_name": "Contact"}]
    entry = {"table_name": "object", "column_name": "object_type_id", "codes": codes}
    with caplog.at_level(logging.WARNING, "shelflife"):
        contacts.purge_contacts_by_level(warehouse_of(data_dictionary=[entry]))
    assert len(caplog.records) == warnings


@pytest.fixture
def report(tangled_warehouse, tmp_path):
    save_cutoffs(tangled_warehouse, str(tmp_path / "report.json"))
    return str(tmp_path / "report.json")


def test_restarted_execution_skips_completed_phases(spark, tangled_warehouse, report):
    baseline = Warehouse.temporary(spark, tangled_warehouse.export.folder)
    expected_counts = collect_sorted_rows(
        execution.execute(baseline, report, confirm=True)
    )

    with stop_at_write("contact", occurrence=2):
        execution.execute(tangled_warehouse, report, confirm=True)
    restarted = reopen_warehouse(tangled_warehouse)
    reading_paths_before = restarted.paths("reading")
    assert (
        collect_sorted_rows(execution.execute(restarted, report, confirm=True))
        == expected_counts
    )
    assert restarted.paths("reading") == reading_paths_before
    for name in execution.EXECUTED_TABLES:
        assert collect_sorted_rows(restarted.table(name)) == collect_sorted_rows(
            baseline.table(name)
        )


def test_targeted_execution_leaves_other_tables_unchanged(tangled_warehouse, report):
    counts_df = execution.execute(
        tangled_warehouse, report, target="community", confirm=True
    )
    assert set(collect_sorted_values(counts_df, "phase")) == {"communities"}
    assert tangled_warehouse.paths("reading") == [
        tangled_warehouse.export.path("reading")
    ]


def test_purge_over_deletion_limit_fails_before_any_write(tangled_warehouse, report):
    strict_policy = replace(DEFAULT_POLICY, max_deletion_percent=1)
    with pytest.raises(LimitExceeded):
        execution.guarded_execute(
            tangled_warehouse, report, strict_policy, confirm=True
        )
    assert not Path(tangled_warehouse.folder).exists()


def test_restart_preserves_pre_purge_backup(tangled_warehouse, report, tmp_path):
    options = {
        "target": "reading",
        "backup_folder": str(tmp_path / "backup"),
        "confirm": True,
    }
    with stop_at_write("reading"):
        execution.guarded_execute(tangled_warehouse, report, **options)
    (counts,) = execution.guarded_execute(
        reopen_warehouse(tangled_warehouse), report, **options
    ).collect()
    backup = TextDump(tangled_warehouse.spark, options["backup_folder"])
    assert backup.is_complete() and counts.rows_deleted > 0
    assert backup.table("reading").count() == counts.rows_deleted + counts.rows_retained


def test_restart_checks_deletion_limit_against_stored_ledger(warehouse_of, tmp_path):
    closed_fields = {"contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP}
    warehouse = warehouse_of(contact=[{"contact_id": 1, **closed_fields}])
    report_path = tmp_path / "ids.json"
    report_path.write_text('{"contact_cutoff": 1}')
    with stop_at_write("contact"):
        execution.execute(warehouse, str(report_path), target="contact", confirm=True)
    with warehouse.change() as change:
        change.replace(
            "contact", warehouse.table("contact").replace(3, 1, "contact_type_id")
        )
    policy = replace(DEFAULT_POLICY, require_backup=False)
    with pytest.raises(LimitExceeded):
        execution.guarded_execute(
            warehouse, str(report_path), policy, target="contact", confirm=True
        )
