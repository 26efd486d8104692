"""Test dry runs, idempotency and persisted output of the invoice, side-table and unit jobs."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelflife.errors import InputError
from shelflife.plans import (
    contacts,
    copy_table,
    invoices,
    loading,
    readings,
    side_tables,
    units,
)
from shelflife.plans.audit import audit_purges
from shelflife.plans.line_archive import tier_lines
from shelflife.plans.rehearsals import reclaimed_storage_report
from shelflife.plans.storage import compact_tables, reclaim_storage
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.sources.schemas import LINE_ARCHIVE
from shelflife.specs import load_specs
from tests.comparison import (
    assert_matches_sql,
    connect,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side
from tests.stops import reopen_warehouse, stop_at_write

SPECS = load_specs()
JOBS = {
    "archive_and_purge_readings": readings.archive_and_purge,
    "load_text_dates": loading.load_text_dates,
    "migrate_copy_rows": copy_table.migrate_copy_rows,
    "purge_closed_communities": contacts.purge_closed_communities,
    "purge_community_units": units.purge_community_units,
    "purge_contacts_by_level": contacts.purge_contacts_by_level,
    "purge_email_attachments": side_tables.purge_email_attachments,
    "purge_expired_invoices": invoices.purge_expired_invoices,
    "purge_inactive_accounts": contacts.purge_inactive_accounts,
    "purge_invoice_lines_with_holds": invoices.purge_lines_with_holds,
    "purge_lines_by_due_date": invoices.purge_lines_by_due_date,
    "purge_orphans": side_tables.purge_orphans,
    "purge_side_tables": side_tables.purge_side_tables,
    "purge_staged_accounts": contacts.purge_staged_accounts,
    "purge_tenant_contacts": contacts.purge_tenant_contacts,
    "resume_account_purge": contacts.resume_account_purge,
    "tier_invoice_lines": tier_lines,
}


@pytest.mark.parametrize("name", JOBS)
def test_dry_run_matches_sql_and_writes_nothing(
    tangled_warehouse, tangled_export, name
):
    assert_matches_sql(JOBS[name](tangled_warehouse), SPECS[name], tangled_export)
    assert not Path(tangled_warehouse.folder).exists()


def test_orphan_purge_is_idempotent_and_preserves_other_rows(tangled_warehouse):
    original_rows = collect_sorted_rows(tangled_warehouse.table("side_record"))
    orphans_df = side_tables.purge_orphans(tangled_warehouse, confirm=True)
    deleted_keys = set(collect_sorted_rows(orphans_df, "record_id", "source_table"))
    retained_rows = [row for row in original_rows if row[:2] not in deleted_keys]
    assert (
        deleted_keys
        and collect_sorted_rows(tangled_warehouse.table("side_record")) == retained_rows
    )

    reopened = reopen_warehouse(tangled_warehouse)
    assert side_tables.purge_orphans(reopened, confirm=True).count() == 0
    assert reopened.paths("side_record") == tangled_warehouse.paths("side_record")
    assert collect_sorted_values(
        reopened.table(side_tables.ORPHAN_COUNTS), "orphans"
    ) == [0, 0, 0, 0]


def test_side_table_purge_uses_policy_retention_periods(warehouse_of):
    expired_fields = {"record_date": OLD_TIMESTAMP}
    warehouse = warehouse_of(
        side_record=[
            side("audit_log", 1, **expired_fields),
            side("audit_log", 2),
            side("log", 3, **expired_fields),
        ]
    )
    policy = Policy(side_table_years={"audit_log": 5})
    side_tables.purge_side_tables(warehouse, policy, confirm=True)
    assert collect_sorted_values(warehouse.table("side_record"), "record_id") == [2, 3]


def test_invoice_lines_are_archived_then_purged_by_age(warehouse_of):
    years = (2017, 2019, 2021, 2023, 2025)
    lines = [
        {"invoice_detail_id": year, "created_date": datetime(year, 1, 1)}
        for year in years
    ]
    warehouse = warehouse_of(invoice_detail=[*lines, {"invoice_detail_id": 0}])

    def get_ids_by_tier():
        table_names = ("invoice_detail", LINE_ARCHIVE)
        return [
            collect_sorted_values(warehouse.table(name), "invoice_detail_id")
            for name in table_names
        ]

    for _ in range(2):
        tier_lines(warehouse, confirm=True)
        assert get_ids_by_tier() == [[0, 2023, 2025], [2019, 2021]]
    paths = [Path(urlparse(path).path) for path in warehouse.paths(LINE_ARCHIVE)]
    partitions = sorted(
        file.parent.name for path in paths for file in path.rglob("*.zstd.parquet")
    )
    assert partitions == ["table_part=2019", "table_part=2021"]
    assert (
        warehouse.table(LINE_ARCHIVE).dtypes == warehouse.table("invoice_detail").dtypes
    )

    tier_lines(warehouse, DEFAULT_POLICY.on(date(2026, 8, 1)), confirm=True)
    assert get_ids_by_tier() == [[0, 2025], [2021, 2023]]


def test_expired_invoice_purge_cascades_and_skips_legal_holds(warehouse_of):
    def make_invoice_records(invoice_id):
        return [
            side(
                "invoice",
                invoice_id,
                record_date=RECENT_TIMESTAMP if invoice_id == 3 else OLD_TIMESTAMP,
            ),
            side("email", invoice_id, object_type_id=71, object_id=invoice_id),
            side(
                "email_tracking", invoice_id, parent_table="email", parent_id=invoice_id
            ),
            side(
                "sm_bill_note", invoice_id, parent_table="sm_bill", parent_id=invoice_id
            ),
        ]

    legal_hold = side("invoice_legal_hold", 2, parent_id=2)
    invoice_ids = (1, 2, 3)
    warehouse = warehouse_of(
        side_record=[
            legal_hold,
            *(row for n in invoice_ids for row in make_invoice_records(n)),
        ],
        sm_bill=[{"sm_bill_id": n, "invoice_id": n} for n in invoice_ids],
    )
    with stop_at_write("sm_bill"):
        invoices.purge_expired_invoices(warehouse, confirm=True)
    table_names = ["email", "email_tracking", "invoice", "sm_bill", "sm_bill_note"]
    for _ in range(2):
        counts_df = invoices.purge_expired_invoices(
            reopen_warehouse(warehouse), confirm=True
        )
        assert collect_sorted_rows(counts_df.filter("rows_retained > 0")) == [
            (name, 1, 2, 1) for name in table_names
        ]
    assert set(
        collect_sorted_values(
            reopen_warehouse(warehouse).row_ids(table_names), "row_id"
        )
    ) == {2, 3}


def test_unit_purge_skips_trees_with_nested_hold_or_open_community(warehouse_of):
    hold_attributes = [{"attribute_type": "Legal Hold", "val_integer": 1}]
    parent_by_unit = {
        10: None,
        11: 10,
        12: 11,
        13: 10,
        20: None,
        21: 20,
        22: 21,
        30: None,
    }
    closed_fields = {
        "object_type_id": 49,
        "contact_type_id": 3,
        "last_updated_on": OLD_TIMESTAMP,
    }
    warehouse = warehouse_of(
        contact=[
            *(
                {"contact_id": root_id, "object_id": root_id, **closed_fields}
                for root_id in (10, 20, 30)
            ),
            {"contact_id": 31, "object_id": 30, "object_type_id": 49},
        ],
        community_logical_unit=[
            {
                "logical_unit_id": unit_id,
                "logical_unit_parent_id": parent_id,
                "unit_attributes": hold_attributes if unit_id == 22 else None,
            }
            for unit_id, parent_id in parent_by_unit.items()
        ],
    )
    deleted_df = units.purge_community_units(warehouse, confirm=True)
    assert collect_sorted_rows(deleted_df) == [
        (10, 10, 3),
        (11, 10, 2),
        (12, 10, 1),
        (13, 10, 1),
    ]
    assert collect_sorted_values(
        warehouse.table(units.UNITS_TABLE), "logical_unit_id"
    ) == [20, 21, 22, 30]
    audit_rows = collect_sorted_rows(
        audit_purges(warehouse), "table_name", "rows_gone", "passed"
    )
    assert audit_rows == [(units.UNITS_TABLE, 4, True), ("contact", 0, True)]


def test_migration_inserts_latest_version_once_and_archives_superseded_versions(
    warehouse_of,
):
    def make_line(line_id, amount, updated_on=None):
        columns = {"amount": Decimal(amount), "updated_on": updated_on}
        return {"subscription_invoice_detail_id": line_id, **columns}

    copy_rows = [
        make_line(1, 11, RECENT_TIMESTAMP),
        make_line(2, 99),
        make_line(2, 20, RECENT_TIMESTAMP),
        make_line(2, 20, RECENT_TIMESTAMP),
    ]
    warehouse = warehouse_of(
        subscription_invoice_detail=[make_line(1, 10)],
        subscription_invoice_detail_1=copy_rows,
    )
    for _ in range(2):
        merged_df = copy_table.migrate_copy_rows(warehouse, confirm=True)
        assert collect_sorted_rows(merged_df, "amount", "migrated") == [
            (10, False),
            (20, True),
        ]
        assert collect_sorted_values(
            warehouse.table(copy_table.SUPERSEDED_VERSIONS), "amount"
        ) == [99]
    assert warehouse.is_done(copy_table.COPY_DROPPABLE)


def test_migration_rejects_schema_mismatch(warehouse_of):
    warehouse = warehouse_of()
    table_name = "subscription_invoice_detail_1"
    with warehouse.change() as change:
        change.replace(
            table_name, warehouse.table(table_name).withColumn("remark", lit(""))
        )
    with pytest.raises(InputError, match="same columns"):
        copy_table.migrate_copy_rows(warehouse, confirm=True)


def test_invalid_date_strings_become_null_without_dropping_rows(warehouse_of):
    # The invalid date is synthetic test data.
    date_strings = ["2012-03-04 05:06:07", "2017-02-30 00:00:00", None]
    warehouse = warehouse_of(
        tenant=[
            {"tenant_id": n, "to_date": value} for n, value in enumerate(date_strings)
        ]
    )
    loading.load_text_dates(warehouse, confirm=True)
    typed_rows = collect_sorted_rows(
        warehouse.table("typed_tenant"), "tenant_id", "to_date"
    )
    assert typed_rows == [(0, OLD_TIMESTAMP), (1, None), (2, None)]
    assert collect_sorted_rows(warehouse.table(loading.QUARANTINE_TABLE)) == [
        ("tenant", 1, date_strings[1], "unreadable")
    ]


def test_compaction_preserves_rows_and_range_partitions_files_by_id(tangled_warehouse):
    original_rows = collect_sorted_rows(tangled_warehouse.table("reading"))
    compact_tables(tangled_warehouse, ["reading"], file_bytes=3000)
    compacted_df = tangled_warehouse.table("reading")
    file_ranges_df = compacted_df.groupBy("_metadata.file_name").agg(
        F.min("reading_id"), F.max("reading_id")
    )
    bounds = [
        bound
        for _, *id_range in collect_sorted_rows(file_ranges_df)
        for bound in id_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)
    assert collect_sorted_rows(compacted_df) == original_rows


def test_reclaimed_storage_is_computed_from_file_sizes(spark, sample_export):
    rows = reclaimed_storage_report(spark, sample_export).collect()
    report = {row.table_name: row for row in rows}
    with connect(sample_export) as connection:
        purge_counts = connection.sql(SPECS["purge_all_targets"]).fetchall()
    assert sum(row.rows_before - row.rows_after for row in report.values()) == sum(
        deleted_count for _, _, deleted_count in purge_counts
    )
    for table_name, row in report.items():
        assert (
            row.bytes_before
            == Path(sample_export, f"{table_name}.parquet").stat().st_size
        )
        assert row.bytes_reclaimed == row.bytes_before - row.bytes_compacted
    assert 0 < report["reading"].bytes_reclaimed < report["reading"].bytes_before
    assert report["reading"].bytes_by_purge > 0


def test_compaction_savings_are_not_attributed_to_purge(tangled_warehouse):
    (report,) = reclaim_storage(tangled_warehouse, ["contact"]).collect()
    assert report.bytes_by_purge == report.percent_by_purge == 0
    assert report.bytes_by_encoding == report.bytes_reclaimed != 0


def test_fully_purged_table_reports_zero_bytes(warehouse_of):
    warehouse = warehouse_of(side_record=[side("log", 1, record_date=OLD_TIMESTAMP)])
    side_tables.purge_side_tables(warehouse, confirm=True)
    (report,) = reclaim_storage(warehouse, ["side_record"]).collect()
    assert (report.rows_after, report.bytes_compacted, report.percent_by_purge) == (
        0,
        0,
        100,
    )
