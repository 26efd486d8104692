"""Tests for restoring one owner's cascade delete from the archive alone. Text is synthetic."""

import pytest

from shelflife.errors import InputError, VerificationError
from shelflife.plans.approved_plan import execute_plan
from shelflife.plans.contacts import purge_staged_accounts
from shelflife.plans.execution import full_cleanup
from shelflife.plans.invoices import purge_expired_invoices
from shelflife.plans.row_archive import restore_contacts, restore_invoices
from shelflife.policy import Policy
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import OLD_TIMESTAMP, side
from tests.stops import faulty_write, reopen_warehouse, stop_at_write

TABLES = ("contact", "tenant", "side_record", "invoice_detail", "sm_bill")
OWNED_RECORD_KINDS = (
    "email",
    "tender",
    "invoice",
    "journal_entry",
    "address",
    "phone",
    "note",
)
PARENT_BY_CHILD_KIND = {
    "email_attachment": "email",
    "tender_detail": "tender",
    "sm_bill_note": "sm_bill",
}
EDGE_CASE_STRINGS = (None, "", " Ünï\n")
NO_SAFEGUARDS_POLICY = Policy(
    max_deletion_percent=100, require_backup=False, require_dry_run=False
)


@pytest.fixture
def accounts(warehouse_of):
    """Create accounts 1 and 2, each with a row keyed by its ID in all 14 logical tables."""
    account_ids = (1, 2)
    owned_records = [
        side(
            kind,
            n,
            object_type_id=1,
            object_id=n,
            body_text=EDGE_CASE_STRINGS[i % 3],
            record_date=OLD_TIMESTAMP,
        )
        for n in account_ids
        for i, kind in enumerate(OWNED_RECORD_KINDS)
    ]
    child_records = [
        side(kind, n, parent_table=PARENT_BY_CHILD_KIND[kind], parent_id=n)
        for n in account_ids
        for kind in PARENT_BY_CHILD_KIND
    ]
    return warehouse_of(
        contact=[{"contact_id": n, "first_name": ""} for n in account_ids],
        tenant=[
            {"tenant_id": n, "contact_id": n, "to_date": str(OLD_TIMESTAMP)}
            for n in account_ids
        ],
        side_record=owned_records + child_records,
        invoice_detail=[{"invoice_detail_id": n, "invoice_id": n} for n in account_ids],
        sm_bill=[
            {"sm_bill_id": n, "tenant_id": n, "invoice_id": n} for n in account_ids
        ],
    )


def snapshot_tables(source):
    return [
        (name, *row)
        for name in TABLES
        for row in collect_sorted_rows(source.table(name))
    ]


def test_single_account_restore_is_resumable_and_idempotent(accounts):
    purge_staged_accounts(accounts, archive=True, confirm=True)
    assert (
        collect_sorted_values(restore_contacts(accounts, [1]), "rows_restored")
        == [1] * 14
    )
    assert snapshot_tables(reopen_warehouse(accounts)) == []

    with stop_at_write("sm_bill"):
        restore_contacts(accounts, [1, 1, 99], confirm=True)
    parent_tables = collect_sorted_values(
        reopen_warehouse(accounts).row_ids(TABLES), "table_name"
    )
    assert parent_tables == sorted(["contact", "tenant", *OWNED_RECORD_KINDS])

    warehouse = reopen_warehouse(accounts)
    assert (
        sum(
            collect_sorted_values(
                restore_contacts(warehouse, [1], confirm=True), "rows_restored"
            )
        )
        == 5
    )
    paths = list(map(warehouse.paths, TABLES))
    assert (
        collect_sorted_values(
            restore_contacts(warehouse, [1], confirm=True), "rows_restored"
        )
        == [0] * 14
    )
    assert list(map(reopen_warehouse(accounts).paths, TABLES)) == paths
    assert snapshot_tables(warehouse) == [
        row for row in snapshot_tables(accounts.export) if row[1] == 1
    ]


@pytest.fixture
def start_plan(accounts, tmp_path):
    """Return a function that starts or restarts the batched purge of both accounts."""
    report = tmp_path / "cutoffs.json"
    report.write_text('{"reading_cutoff": 1}')

    def start(archive):
        execute_plan(
            reopen_warehouse(accounts),
            str(report),
            NO_SAFEGUARDS_POLICY,
            archive=archive,
            confirm=True,
        )

    return start


def test_restarted_plan_fully_archives_each_account_once(accounts, start_plan):
    with stop_at_write("invoice_detail"):
        start_plan(archive=True)
    start_plan(archive=True)
    warehouse = reopen_warehouse(accounts)
    assert warehouse.table("contact").isEmpty()
    assert collect_sorted_values(
        warehouse.table("contact_archive_contact"), "row_id"
    ) == [1, 2]
    restored_df = restore_contacts(warehouse, [1, 2], confirm=True)
    assert collect_sorted_values(restored_df, "rows_restored") == [2] * 8
    assert snapshot_tables(warehouse) == snapshot_tables(accounts.export)


def test_plan_refuses_to_archive_partially_purged_accounts(accounts, start_plan):
    with stop_at_write("side_record", occurrence=2):
        start_plan(archive=False)
    with pytest.raises(InputError, match="too late"):
        start_plan(archive=True)
    assert collect_sorted_values(
        reopen_warehouse(accounts).kinds("email"), "record_id"
    ) == [1, 2]


def test_full_cleanup_archives_communities_and_other_contacts(warehouse_of, tmp_path):
    object_types = {1: 49, 2: 94, 3: 94}
    closed_fields = {"contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP}
    warehouse = warehouse_of(
        contact=[
            {"contact_id": n, "object_type_id": object_types[n], **closed_fields}
            for n in object_types
        ],
        side_record=[
            side("note", n, object_type_id=object_types[n], object_id=n)
            for n in object_types
        ],
    )
    report = f"{tmp_path}/cutoffs.json"
    backup_dir = f"{tmp_path}/backup"
    full_cleanup(
        warehouse, report, backup_dir, NO_SAFEGUARDS_POLICY, archive=True, confirm=True
    )
    assert snapshot_tables(warehouse) == []
    restore_contacts(warehouse, [1, 2], confirm=True)
    assert snapshot_tables(warehouse) == [
        row for row in snapshot_tables(warehouse.export) if row[1] != 3
    ]


def test_incomplete_archive_blocks_deletion(accounts):
    with faulty_write("contact_archive_side_record", lambda df: df.filter("depth < 3")):
        with pytest.raises(VerificationError, match="archive differs"):
            purge_staged_accounts(accounts, archive=True, confirm=True)
    assert snapshot_tables(reopen_warehouse(accounts)) == snapshot_tables(
        accounts.export
    )
    with pytest.raises(InputError, match="--archive"):
        restore_contacts(accounts, [1], confirm=True)


def test_invoice_is_restored_unless_primary_key_conflicts(accounts):
    purge_expired_invoices(accounts, archive=True, confirm=True)
    rows_after_purge = snapshot_tables(accounts)
    restored_tables = collect_sorted_values(
        restore_invoices(accounts, [2], confirm=True), "table_name"
    )
    assert restored_tables == ["invoice", "invoice_detail", "sm_bill", "sm_bill_note"]
    expected = [
        row
        for row in snapshot_tables(accounts.export)
        if row in rows_after_purge or row[1] == 2
    ]
    assert snapshot_tables(accounts) == expected != rows_after_purge

    with accounts.change() as change:
        bill_df = accounts.export.table("sm_bill").filter("sm_bill_id = 1")
        change.append("sm_bill", bill_df.fillna("another bill"))
    with pytest.raises(VerificationError, match="sm_bill 1 is now another row"):
        restore_invoices(accounts, [1], confirm=True)
    assert collect_sorted_values(accounts.kinds("invoice"), "record_id") == [2]
