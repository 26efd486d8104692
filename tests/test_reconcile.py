"""Tests that audits identify the exact rows that differ. All discrepancies are synthetic."""

from datetime import timedelta

import pytest

from shelflife.operators import reconcile
from shelflife.operators.reconcile import Reconciliation
from shelflife.plans.audit import (
    FINDINGS_TABLE,
    audit_findings,
    audit_purges,
    audit_trial,
)
from shelflife.plans.side_tables import purge_side_tables
from shelflife.sources.tables import TableOverlay
from tests.comparison import sort_rows, collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side
from tests.stops import reopen_warehouse


def trail(*entries):
    return [
        dict(trail_id=n, table_name=name, row_id=row_id)
        for n, (name, row_id) in enumerate(entries)
    ]


def test_reports_every_finding_type_without_fan_out_from_duplicates(warehouse_of):
    def make_contact(contact_id, **columns):
        return {"contact_id": contact_id, "first_name": "Ann", **columns}

    warehouse = warehouse_of(
        contact=map(make_contact, range(1, 8)),
        contact_after=[
            *map(make_contact, (1, 4, 5, 5, 5, 6, 8, 9, 9)),
            make_contact(6, first_name=None, last_name="Ann"),
            make_contact(6, object_id=1),
            make_contact(7, first_name="ann"),
        ],
        # One note is deleted and one added, so the note count and non-key values still match.
        side_record=[side("note", 1), side("token", 1)],
        side_record_after=[side("note", 2)],
        purge_trail=trail(
            *(("contact", n) for n in (2, 2, 4, 5, 5, 9, 10)),
            *(("token", 1), ("Contact", 3), ("not_exported", 1), ("side_record", 1)),
        ),
    )
    expected = [
        ("contact", 3, "unlogged_loss", 0, 0, None),
        ("contact", 4, "logged_survivor", 1, 1, None),
        ("contact", 5, "logged_survivor", 3, 2, None),
        ("contact", 5, "repeated", 3, 2, None),
        ("contact", 6, "changed", 3, 0, "first_name,last_name,object_id"),
        ("contact", 6, "repeated", 3, 0, None),
        ("contact", 7, "changed", 1, 0, "first_name"),
        ("contact", 8, "added", 1, 0, None),
        ("contact", 9, "added", 2, 1, None),
        ("contact", 9, "repeated", 2, 1, None),
        ("contact", 9, "unknown_logged", 2, 1, None),
        ("contact", 10, "unknown_logged", 0, 1, None),
        ("note", 1, "unlogged_loss", 0, 0, None),
        ("note", 2, "added", 1, 0, None),
    ]
    assert collect_sorted_rows(audit_trial(warehouse, confirm=True)) == expected
    assert (
        collect_sorted_rows(reopen_warehouse(warehouse).table(FINDINGS_TABLE))
        == expected
    )


@pytest.mark.parametrize("buckets", [1, reconcile.BUCKETS])
def test_detects_subtle_value_changes(warehouse_of, monkeypatch, buckets):
    monkeypatch.setattr(reconcile, "BUCKETS", buckets)
    hold, pets = (
        {"attribute_type": name, "val_integer": 1} for name in ("Legal Hold", "Pets")
    )
    array_pairs = [
        (None, []),
        ([hold, pets], [pets, hold]),
        ([None, hold], [hold, None]),
        ([None], [{}]),
    ]
    # The last two rows swap their text values.
    text_pairs = [(None, ""), ("a", "a "), ("é", "é"), ("x", "y"), ("y", "x")]
    timestamps = (RECENT_TIMESTAMP, RECENT_TIMESTAMP + timedelta(microseconds=1))

    def make_units(version):
        pairs = enumerate([*array_pairs, ([None, {}], [None, {}])])
        return [
            {"logical_unit_id": n, "unit_attributes": pair[version]}
            for n, pair in pairs
        ]

    def make_side_records(version):
        notes = [
            side("note", n, body_text=pair[version])
            for n, pair in enumerate(text_pairs)
        ]
        return [*notes, side("log", 1, record_date=timestamps[version])]

    warehouse = warehouse_of(
        community_logical_unit=make_units(0),
        community_logical_unit_after=make_units(1),
        side_record=make_side_records(0),
        side_record_after=make_side_records(1),
    )
    assert collect_sorted_rows(
        audit_trial(warehouse), "table_name", "row_id", "changed_columns"
    ) == sort_rows(
        [
            *(("community_logical_unit", n, "unit_attributes") for n in range(4)),
            *(("note", n, "body_text") for n in range(5)),
            ("log", 1, "record_date"),
        ]
    )


def test_only_mismatched_buckets_are_compared_by_id(spark, warehouse_of):
    before = warehouse_of(contact=[{"contact_id": n} for n in range(20_000)])
    remaining_df = before.table("contact").filter(
        "contact_id % 10 > 0 AND contact_id <> 777"
    )
    logged_df = spark.range(0, 20_000, 10).selectExpr(
        "'contact' AS table_name", "id AS row_id"
    )
    audit = Reconciliation(
        before, TableOverlay(before, {"contact": remaining_df}), logged_df, ["contact"]
    )
    assert audit.suspects().count() < 200
    assert collect_sorted_values(audit.findings(), "row_id") == [777]


def test_audit_fails_when_counts_match_but_wrong_rows_were_deleted(warehouse_of):
    timestamps = enumerate([OLD_TIMESTAMP, RECENT_TIMESTAMP, RECENT_TIMESTAMP])
    warehouse = warehouse_of(
        side_record=[side("log", n, record_date=ts) for n, ts in timestamps]
    )
    purge_side_tables(warehouse, confirm=True)
    with warehouse.change() as change:
        change.replace(
            "side_record",
            warehouse.export.table("side_record").filter("record_id <> 1"),
        )
    assert collect_sorted_rows(audit_purges(warehouse, ["side_record"])) == [
        ("log", 3, 0, 0, 1, 1, False)
    ]
    findings = collect_sorted_rows(
        audit_findings(warehouse, ["log"]), "row_id", "finding"
    )
    assert findings == [(0, "logged_survivor"), (1, "unlogged_loss")]
