"""Test undoing individual purge runs from a backup. All text values are synthetic."""

from pathlib import Path

import pytest

from shelflife.errors import InputError, VerificationError
from shelflife.operators.frames import create_local_df
from shelflife.plans.audit import audit_findings
from shelflife.plans.backup import back_up
from shelflife.plans.copy_table import migrate_copy_rows
from shelflife.plans.execution import guarded_execute
from shelflife.plans.invoices import purge_expired_invoices
from shelflife.plans.line_archive import tier_lines
from shelflife.plans.removal import purge_log, remove
from shelflife.plans.safeguards import safeguards
from shelflife.plans.side_tables import purge_orphans
from shelflife.plans.undo import undo_for_residents, undo_run
from shelflife.plans.units import purge_community_units
from shelflife.policy import Policy
from shelflife.rules.copy_table import COPY_TABLE, LINE_ID_COLUMN, MAIN_TABLE
from shelflife.sources.schemas import LINE_ARCHIVE, group_by_physical_table
from shelflife.sources.tables import Export
from shelflife.sources.warehouse import Warehouse
from tests.commands import run
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import OLD_TIMESTAMP, side, write_export
from tests.stops import faulty_write, reopen_warehouse, stop_at_write

TABLES = ("contact", "side_record")
NO_DELETION_LIMIT_POLICY = Policy(max_deletion_percent=100)


@pytest.fixture
def backup(tmp_path):
    return f"{tmp_path}/backup"


@pytest.fixture
def notes(warehouse_of, backup):
    """Return a backed-up warehouse with contacts 1 to 3, each owning a note with the same ID."""
    body_by_id = dict(enumerate((None, "", " Ünï\n"), 1))
    warehouse = warehouse_of(
        contact=[{"contact_id": n} for n in body_by_id],
        side_record=[
            side("note", n, object_type_id=1, object_id=n, body_text=body_by_id[n])
            for n in body_by_id
        ],
    )
    back_up(warehouse, backup, TABLES)
    return warehouse


@pytest.fixture
def foreign_backup(spark, tmp_path):
    """Return a valid backup of another export, where contact 2's name is empty instead of null."""
    contact_rows = [{"contact_id": 1}, {"contact_id": 2, "first_name": ""}]
    other_export = Export(spark, write_export(tmp_path / "other", contact=contact_rows))
    back_up(other_export, f"{tmp_path}/foreign", ["contact"])
    return f"{tmp_path}/foreign"


def purge(warehouse, run_name, **ids):
    rows = [(table, row_id) for table in ids for row_id in ids[table]]
    ledger_df = create_local_df(
        warehouse.spark, rows, "table_name string, row_id bigint"
    )
    with warehouse.change() as change:
        remove(change, run_name, ledger_df, list(ids))


def snapshot_tables(tables, table_names=TABLES):
    return {
        name: sorted(map(repr, tables.table(name).collect())) for name in table_names
    }


@pytest.mark.parametrize(
    "job", [purge_orphans, purge_expired_invoices, purge_community_units]
)
def test_undo_restores_purged_tables_to_match_export(spark, sample_export, backup, job):
    warehouse = Warehouse.temporary(spark, sample_export)
    with safeguards(warehouse, NO_DELETION_LIMIT_POLICY, backup):
        job(warehouse, confirm=True)
    deletions_df = purge_log(warehouse).filter("rows_deleted > 0")
    undo_df = undo_run(warehouse, deletions_df.first().run, backup, confirm=True)
    assert collect_sorted_rows(undo_df) == collect_sorted_rows(
        deletions_df.selectExpr("table_name", "'restored'", "rows_deleted")
    )
    physical_tables = group_by_physical_table(
        collect_sorted_values(deletions_df, "table_name")
    )
    assert snapshot_tables(
        reopen_warehouse(warehouse), physical_tables
    ) == snapshot_tables(warehouse.export, physical_tables)


def test_undo_is_atomic_and_idempotent(spark, notes, backup):
    purge(notes, "mistake_notes", note=[1, 3])
    purge(notes, "mistake_contacts", contact=[3])
    purge(notes, "mistakenly_similar", note=[2])
    purged_snapshot = snapshot_tables(notes)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.iterdir())
    expected = [("contact", "restored", 1), ("note", "restored", 2)]
    assert collect_sorted_rows(undo_run(notes, "mistake", backup)) == expected
    with stop_at_write("contact"):
        undo_run(notes, "mistake", backup, confirm=True)
    with faulty_write("side_record", lambda df: df.fillna("")):
        with pytest.raises(VerificationError, match="differ"):
            undo_run(notes, "mistake", backup, confirm=True)
    assert snapshot_tables(reopen_warehouse(notes)) == purged_snapshot

    options = ["--warehouse", notes.folder, "--run", "mistake", "--backup", backup]
    assert run("undo-run", *options, "--confirm") == 0
    warehouse = reopen_warehouse(notes)
    rerun_df = undo_run(warehouse, "mistake", backup, confirm=True)
    assert collect_sorted_values(rerun_df, "outcome") == ["already_back"] * 2
    assert set(checkpoint_dir.iterdir()) == initial_checkpoints
    note_rows = collect_sorted_rows(warehouse.kinds("note"), "record_id", "body_text")
    assert note_rows == [(1, None), (3, " Ünï\n")]
    assert audit_findings(warehouse, TABLES).collect() == []


def test_undo_restores_selected_contacts_and_dependents_from_either_phase(
    warehouse_of, backup, tmp_path
):
    object_types = {1: 49, 2: 94, 3: 94, 4: 94}
    report_path = tmp_path / "cutoffs.json"
    closed_fields = {"contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP}
    warehouse = warehouse_of(
        contact=[
            {"contact_id": n, "object_type_id": object_types[n], **closed_fields}
            for n in object_types
        ],
        # Each note's ID matches the ID of a contact other than its owner.
        side_record=[
            side("note", 5 - n, object_type_id=object_types[n], object_id=n)
            for n in object_types
        ],
        tenant=[
            {"tenant_id": 1, "contact_id": 3},
            {"tenant_id": 2, "contact_id": 4, "to_date": str(OLD_TIMESTAMP)},
            {"tenant_id": 3},
        ],
    )
    report_path.write_text('{"contact_cutoff": 4}')
    options = {"target": "contact", "backup_folder": backup, "confirm": True}
    guarded_execute(warehouse, str(report_path), NO_DELETION_LIMIT_POLICY, **options)

    command = [
        "undo-run",
        "--warehouse",
        warehouse.folder,
        "--run",
        "closed",
        "--backup",
        backup,
    ]
    assert run(*command, "--contact-ids", 1, 2, 2, 99, "--confirm") == 0
    warehouse = reopen_warehouse(warehouse)
    restored_keys = [("contact", 1), ("contact", 2), ("note", 3), ("note", 4)]
    assert collect_sorted_rows(warehouse.row_ids(TABLES)) == restored_keys
    undo_for_residents(warehouse, "closed", backup, confirm=True)
    assert collect_sorted_rows(warehouse.row_ids(TABLES)) == sorted(
        [*restored_keys, ("contact", 3), ("note", 2)]
    )
    assert (
        undo_run(warehouse, "closed", backup, contact_ids=[], confirm=True).collect()
        == []
    )

    note_outcomes_df = undo_run(warehouse, "closed", backup, confirm=True).filter(
        "table_name = 'note'"
    )
    assert collect_sorted_rows(note_outcomes_df, "outcome", "row_count") == [
        ("already_back", 3),
        ("restored", 1),
    ]
    assert snapshot_tables(warehouse) == snapshot_tables(warehouse.export)


def test_undo_restores_selected_invoice_with_its_lines(warehouse_of, backup):
    warehouse = warehouse_of(
        side_record=[side("invoice", n, record_date=OLD_TIMESTAMP) for n in (1, 2)],
        invoice_detail=[
            {"invoice_detail_id": n, "invoice_id": 1 + n % 2} for n in (1, 2, 3)
        ],
    )
    table_names = ["side_record", "invoice_detail"]
    back_up(warehouse, backup, table_names)
    purge_expired_invoices(warehouse, confirm=True)
    with pytest.raises(InputError, match="did not choose its rows by contact_id"):
        undo_run(warehouse, "expired_invoices", backup, contact_ids=[2])
    with pytest.raises(InputError, match="not both"):
        undo_run(
            warehouse, "expired_invoices", backup, contact_ids=[2], invoice_ids=[2]
        )
    undo_run(warehouse, "expired_invoices", backup, invoice_ids=[2], confirm=True)
    restored_keys = [("invoice", 2), ("invoice_detail", 1), ("invoice_detail", 3)]
    assert collect_sorted_rows(warehouse.row_ids(table_names)) == restored_keys


def test_undo_skips_rows_deleted_again_by_another_run(notes, backup):
    purge(notes, "first", note=[1, 2])
    undo_run(notes, "first", backup, confirm=True)
    purge(notes, "second", note=[2])
    purge(notes, "first", note=[1])
    undo_df = undo_run(notes, "first", backup, confirm=True)
    assert collect_sorted_rows(undo_df) == [
        ("note", "removed_again", 1),
        ("note", "restored", 1),
    ]
    assert collect_sorted_values(notes.kinds("note"), "record_id") == [1, 3]


def test_undo_fails_until_parent_deleted_by_later_run_is_restored(notes, backup):
    purge(notes, "first", note=[1, 2])
    purge(notes, "second", contact=[2])
    with pytest.raises(
        VerificationError, match="note 2 .* without contact 2; undo second first"
    ):
        undo_run(notes, "first", backup, confirm=True)
    assert collect_sorted_values(notes.kinds("note"), "record_id") == [3]
    for run_name in ("second", "first"):
        undo_run(notes, run_name, backup, confirm=True)
    assert snapshot_tables(notes) == snapshot_tables(notes.export)


def test_undo_rejects_incomplete_or_corrupt_backups_and_key_conflicts(
    notes, backup, tmp_path
):
    def assert_undo_rejected(backup_folder, error_pattern):
        snapshot_before = snapshot_tables(notes)
        with pytest.raises(VerificationError, match=error_pattern):
            undo_run(notes, "first", backup_folder, confirm=True)
        assert snapshot_tables(reopen_warehouse(notes)) == snapshot_before

    purge(notes, "first", note=[1], contact=[1])
    back_up(notes, f"{tmp_path}/too_late", TABLES)
    assert_undo_rejected(f"{tmp_path}/too_late", "contact 1 is not in the backup")
    back_up(notes.export, f"{tmp_path}/partial", ["contact"])
    assert_undo_rejected(f"{tmp_path}/partial", "lacks side_record")
    with notes.change() as change:
        change.append(
            "contact",
            notes.export.table("contact").filter("contact_id = 1").fillna("x"),
        )
    assert_undo_rejected(backup, "contact 1 is now another row")
    # Simulate corruption by reversing the bytes of the backup file.
    (part_file,) = Path(backup).glob("contact/part-*")
    part_file.write_bytes(part_file.read_bytes()[::-1])
    assert_undo_rejected(backup, "damaged")


def test_backup_of_another_export_restores_only_identical_rows(notes, foreign_backup):
    purge(notes, "first", contact=[1])
    purge(notes, "second", contact=[2])
    with pytest.raises(VerificationError, match="contact 2 .* is not the exported row"):
        undo_run(notes, "second", foreign_backup, confirm=True)
    undo_run(notes, "first", foreign_backup, confirm=True)
    assert collect_sorted_values(
        reopen_warehouse(notes).table("contact"), "contact_id"
    ) == [1, 3]


def test_undo_without_export_requires_backup_accepted_at_purge_time(
    notes, backup, foreign_backup
):
    snapshot_before = snapshot_tables(notes)
    with safeguards(notes, NO_DELETION_LIMIT_POLICY, backup):
        purge(notes, "first", contact=[2])
    Path(notes.export.path("contact").removeprefix("file:")).unlink()
    warehouse = reopen_warehouse(notes)
    with pytest.raises(VerificationError, match="no purge of contact relied on"):
        undo_run(warehouse, "first", foreign_backup, confirm=True)
    undo_run(warehouse, "first", backup, confirm=True)
    assert snapshot_tables(warehouse) == snapshot_before


def test_undo_verifies_migrated_rows_against_copy_table(warehouse_of, backup):
    warehouse = warehouse_of(
        **{MAIN_TABLE: [{LINE_ID_COLUMN: 1}], COPY_TABLE: [{LINE_ID_COLUMN: 2}]}
    )
    merged_rows = collect_sorted_rows(migrate_copy_rows(warehouse, confirm=True))
    back_up(warehouse, backup, [MAIN_TABLE])
    purge(warehouse, "first", **{MAIN_TABLE: [1, 2]})
    undo_run(warehouse, "first", backup, confirm=True)
    assert collect_sorted_rows(warehouse.table(MAIN_TABLE)) == merged_rows


def test_undo_rejects_unknown_run_and_returns_no_rows_for_noop_run(notes, backup):
    with pytest.raises(InputError, match="no run idle"):
        undo_run(notes, "idle", backup)
    purge(notes, "idle", note=[])
    assert undo_run(notes, "idle", backup, confirm=True).collect() == []


def test_undo_does_not_duplicate_archived_lines(tangled_warehouse, backup):
    warehouse = tangled_warehouse
    with safeguards(warehouse, NO_DELETION_LIMIT_POLICY, backup):
        tier_lines(warehouse, confirm=True)
    undo_df = undo_run(warehouse, "line_tiers", backup, confirm=True)
    assert collect_sorted_values(undo_df, "outcome") == ["moved", "restored"]
    all_lines_df = warehouse.table("invoice_detail").unionByName(
        warehouse.table(LINE_ARCHIVE)
    )
    assert collect_sorted_rows(all_lines_df) == collect_sorted_rows(
        warehouse.export.table("invoice_detail")
    )
