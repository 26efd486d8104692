"""Test that backups restore losslessly and corrupt backups are never marked complete."""

from pathlib import Path

import pytest

from shelflife.errors import InputError, VerificationError
from shelflife.plans import backup
from shelflife.sources.tables import Export, TableOverlay
from shelflife.sources.text_dump import TextDump
from tests.comparison import collect_sorted_rows
from tests.reads import with_read_counter


def test_round_trip_preserves_schema_and_values(spark, tangled_export, tmp_path):
    source = Export(spark, tangled_export)
    table_names = (*backup.PURGED_TABLES, "community_logical_unit")
    backup.back_up(source, str(tmp_path / "backup"), table_names)
    backup.restore_backup(spark, str(tmp_path / "backup"), str(tmp_path / "restored"))
    restored = Export(spark, tmp_path / "restored")
    for name in table_names:
        assert restored.table(name).dtypes == source.table(name).dtypes
        assert collect_sorted_rows(restored.table(name)) == collect_sorted_rows(
            source.table(name)
        )
    with pytest.raises(InputError, match="not empty"):
        backup.back_up(source, str(tmp_path / "backup"))


@pytest.mark.parametrize("ids", [[], [1, 2, 2, None]])
def test_backup_scans_source_once(spark, export_of, tmp_path, ids):
    export = Export(spark, export_of(contact=[{"contact_id": n} for n in ids]))
    contacts_df, rows_read = with_read_counter(export.table("contact"))
    report_df = backup.back_up(
        TableOverlay(export, {"contact": contacts_df}), f"{tmp_path}/b", ["contact"]
    )
    assert set(collect_sorted_rows(report_df, "row_count", "mismatches")) == {
        (len(ids), 0)
    }
    assert TextDump(spark, f"{tmp_path}/b").manifest["contact"]["rows"] == len(ids)
    assert rows_read.value == len(ids)


def test_rejects_new_backup_that_differs_from_source(
    spark, export_of, tmp_path, monkeypatch
):
    source = Export(spark, export_of(contact=[{"contact_id": 1}]))
    original_read_table = TextDump.table
    # Simulate corruption when the backup is read back.
    monkeypatch.setattr(
        TextDump, "table", lambda dump, name: original_read_table(dump, name).fillna("")
    )
    with pytest.raises(VerificationError, match="differs from its source"):
        backup.back_up(source, f"{tmp_path}/backup", ["contact"])
    assert not TextDump(spark, f"{tmp_path}/backup").is_complete()


# The contact names and the dump corruption are synthetic.
@pytest.mark.parametrize(
    ("text", "damaged", "mismatched"),
    [
        ('"Ann"', '"Ann "', ["first_name"]),
        ('"first_name":"Ann"', '"last_name":"Ann"', ["first_name", "last_name"]),
        (',"first_name":""', "", ["first_name"]),
        ('{"contact_id":3}\n', "", ["contact_id"]),
        ('{"contact_id":3}\n', '{"contact_id":3}\n' * 3, []),
    ],
)
def test_detects_corrupt_backup(spark, export_of, tmp_path, text, damaged, mismatched):
    contacts = [
        {"contact_id": n, "first_name": name}
        for n, name in enumerate(["Ann", "", None], 1)
    ]
    source = Export(spark, export_of(contact=contacts))
    folder = tmp_path / "damaged"
    intact_dump = TextDump.create(
        source, ["contact"], str(tmp_path / "intact"), compression="none"
    )
    (part_file,) = Path(intact_dump.folder).glob("contact/part-*.json")
    (folder / "contact").mkdir(parents=True)
    (folder / "contact" / part_file.name).write_text(
        part_file.read_text().replace(text, damaged)
    )
    (folder / "manifest.json").write_text(
        Path(intact_dump.folder, "manifest.json").read_text()
    )

    corrupt_dump = TextDump(spark, str(folder))
    mismatches_df = backup.compare_backup(source, corrupt_dump).filter("mismatches > 0")
    assert collect_sorted_rows(mismatches_df, "column_name", "mismatches") == [
        (column, 1) for column in mismatched
    ]
    with pytest.raises(VerificationError):
        backup.verify_backup(source, corrupt_dump)
    with pytest.raises(InputError, match="never verified"):
        backup.restore_backup(spark, str(folder), str(tmp_path / "restored"))
