"""Tests for reference traversal through chains and cycles, and for Parquet scan pushdown."""

from shelflife.policy import DEFAULT_POLICY
from shelflife.reports.integrity import cascade_closure
from shelflife.rules.readings import deletable_readings
from shelflife.sources.tables import Export
from tests.comparison import collect_sorted_rows
from tests.exports import OLD_TIMESTAMP, side


def test_cascade_closure_terminates_on_cycle_and_uses_shortest_path_depth(
    spark, export_of
):
    def make_note(note_id):
        contact_id = 1 if note_id in (0, 7) else None
        parent_ref = {"parent_table": "note", "parent_id": (note_id - 1) % 10}
        return side("note", note_id, contact_id=contact_id, **parent_ref)

    export_dir = export_of(
        contact=[
            {"contact_id": 1, "contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP}
        ],
        side_record=[
            *map(make_note, range(10)),
            side("phone", 1, parent_table="email", parent_id=1),
        ],
    )
    expected_notes = [("note", note_id, note_id % 7 + 1) for note_id in range(10)]
    assert collect_sorted_rows(cascade_closure(spark, export_dir)) == [
        ("contact", 1, 0),
        *expected_notes,
    ]


def test_reading_rule_pushes_down_predicates_and_prunes_columns(spark, sample_export):
    deletable_df = deletable_readings(Export(spark, sample_export), DEFAULT_POLICY)
    ids_df = deletable_df.filter("reading_id < 5").select("reading_id")
    plan = spark._jvm.PythonSQLUtils.explainString(
        ids_df._jdf.queryExecution(), "formatted"
    )
    assert (
        "LessThan(date_imported,2023-08-01T00:00)" in plan
        and "LessThan(reading_id,5)" in plan
    )
    assert (
        "ReadSchema: struct<reading_id:bigint,guid:string,date_imported:timestamp_ntz>"
        in plan
    )
    assert "ReadSchema: struct<guid:string>" in plan
