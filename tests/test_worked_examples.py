"""Test reports on a small export against hand-computed results rather than reference SQL."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelflife.catalog import SIMULATIONS, REPORTS
from tests.comparison import sort_rows, collect_sorted_rows
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side, write_export

LINES = "invoice_detail"
MAIN = "subscription_invoice_detail"
DUE_2015 = datetime(2015, 1, 1)
DUE_2021 = datetime(2021, 1, 1)
OLD_TIMESTAMP_AGE_DAYS = (date(2025, 8, 1) - OLD_TIMESTAMP.date()).days


def make_invoice_line(line_id, invoice_id, amount, **columns):
    return dict(
        invoice_detail_id=line_id,
        invoice_id=invoice_id,
        amount=Decimal(amount),
        **columns,
    )


def subscription(row_id, line_id, subscription_id, amount, created_on=None):
    foreign_keys = {
        "invoice_detail_id": line_id,
        "subscription_id": subscription_id,
        "invoice_id": 1,
    }
    amount = None if amount is None else Decimal(amount)
    return {
        f"{MAIN}_id": row_id,
        **foreign_keys,
        "amount": amount,
        "created_on": created_on,
    }


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Write a small export with two invoices and several dangling foreign keys.

    Invoice 1 is on legal hold, has three bills and belongs to retired contact 1. Invoice 2 has
    no bill. Invoice 9, line 99 and contact 77 are referenced but do not exist.
    """
    due_dates = ["2015-01-01 00:00:00", "2021-01-01 00:00:00", "0000-00-00 00:00:00"]
    foreign_key = {
        "referenced_table_name": "invoice",
        "referenced_column_name": "invoice_id",
    }
    table_stats = {"table_type": "BASE TABLE", "data_bytes": 8, "index_bytes": 2}
    return write_export(
        tmp_path_factory.mktemp("worked"),
        contact=[
            {"contact_id": 1, "contact_type_id": 3, "last_updated_on": OLD_TIMESTAMP},
            {
                "contact_id": 2,
                "company_name": "zy Court",
                "last_updated_on": RECENT_TIMESTAMP,
            },
        ],
        side_record=[
            side("invoice", 1, object_type_id=1, object_id=1),
            side("invoice", 2),
            side("invoice_legal_hold", 1, parent_table="invoice", parent_id=1),
            side("bank", 1, contact_id=1),
            side("bank", 2, contact_id=2),
        ],
        sm_bill=[
            dict(sm_bill_id=n, invoice_id=1, payment_due_date=due_date)
            for n, due_date in enumerate(due_dates)
        ],
        invoice_detail=[
            make_invoice_line(10, 2, 5, object_type_id=94, object_id=77),
            make_invoice_line(
                11, 1, 7, object_type_id=94, object_id=2, created_date=OLD_TIMESTAMP
            ),
            make_invoice_line(12, 1, 1),
            make_invoice_line(13, 9, 3),
        ],
        subscription_invoice_detail=[
            subscription(1, 11, 5, 0),
            subscription(2, 10, 5, 20),
            subscription(3, 13, None, 30),
            subscription(4, 99, 6, 40),
        ],
        subscription_invoice_detail_1=[
            subscription(1, 11, 5, None),
            subscription(3, 13, None, 30),
            *[subscription(8, 12, 7, 1, OLD_TIMESTAMP)] * 2,
            subscription(9, 12, 5, 1),
        ],
        data_dictionary=[
            {
                "table_name": LINES,
                "column_name": "invoice_id",
                **foreign_key,
                **table_stats,
            }
        ],
    )


# Maps each query name to (filter condition, expected rows after filtering).
EXPECTED_RESULTS = {
    "billing_chain_verification": (
        "true",
        [(1, 4, 4), (2, 3, 3), (3, 2, 2), (4, 3, 1), (5, 2, 1)],
    ),
    "chain_age_by_year": (
        "true",
        [
            (LINES, 2015, 2, 2, 50, DUE_2015, DUE_2015),
            (LINES, 2021, 2, 2, 50, DUE_2021, DUE_2021),
            (MAIN, 2015, 1, 1, 50, DUE_2015, DUE_2015),
            (MAIN, 2021, 1, 1, 50, DUE_2021, DUE_2021),
        ],
    ),
    "chain_retention_split": (
        "true",
        [
            (LINES, "DELETABLE", 2, 2, 50, 11, 12, "ID range: 11 to 12"),
            (LINES, "RETAIN", 2, 2, 50, 11, 12, "ID range: 11 to 12"),
            (MAIN, "DELETABLE", 1, 1, 50, 1, 1, "ID range: 1 to 1"),
            (MAIN, "RETAIN", 1, 1, 50, 1, 1, "ID range: 1 to 1"),
        ],
    ),
    "invoice_executive_summary": (
        "true",
        [
            ("total_lines", 4, "4"),
            ("dated_lines", 1, "1"),
            ("undated_lines", 3, "3"),
            ("deletable_3y", 1, "1"),
            ("deletable_5y", 1, "1"),
            ("subscription_lines", 4, "4"),
            ("copy_rows", 5, "5"),
            ("lines_with_due_date", 2, "2"),
            ("deletable_5y_by_due_date", 2, "2"),
            ("subscription_deletable_5y_by_due_date", 1, "1"),
        ],
    ),
    "chain_cutoff_ids": (
        "retention_years < 7",
        [
            (LINES, 3, 4, 2, 12, DUE_2015, DUE_2021, 50, 1),
            (LINES, 5, 2, 2, 12, DUE_2015, DUE_2015, 50, 1),
            (MAIN, 3, 2, 1, 1, DUE_2015, DUE_2021, 25, 0),
            (MAIN, 5, 1, 1, 1, DUE_2015, DUE_2015, 25, 0),
        ],
    ),
    "undatable_lines": (
        "true",
        [
            (LINES, "invoice", 1, 3),
            (LINES, "sm_bill", 1, 5),
            (MAIN, "invoice", 1, 30),
            (MAIN, LINES, 1, 40),
            (MAIN, "sm_bill", 1, 20),
        ],
    ),
    "due_date_anomalies": ("record_count > 0", [("zero_date", 2, 2, 1)]),
    "chain_storage_savings": (
        f"table_name = '{LINES}' AND retention_years = 7",
        [(LINES, 7, 2, 50, 40, 20)],
    ),
    "copy_comparison_summary": (
        "true",
        [
            (MAIN, 4, 4, 2, 2, 50, None, None, None, False),
            (
                f"{MAIN}_1",
                5,
                4,
                2,
                2,
                50,
                OLD_TIMESTAMP,
                OLD_TIMESTAMP,
                OLD_TIMESTAMP_AGE_DAYS,
                False,
            ),
        ],
    ),
    "copy_row_differences": ("true", [(1, 1, 1, "amount")]),
    "copy_only_rows": (
        "true",
        [(8, 7, 12, 1, OLD_TIMESTAMP, None, 2), (9, 5, 12, 1, None, None, 1)],
    ),
    "copy_drop_recommendation": (
        "true",
        [(3, 3, 1, 1, "LOW", "MIGRATE_FIRST", 0, "PARTIAL")],
    ),
    "copy_content_integrity": (
        "record_count > 0",
        [
            ("legacy", "identical", 1, 50),
            ("legacy", "indeterminate", 1, 50),
            ("null_safe", "different", 1, 50),
            ("null_safe", "identical", 1, 50),
        ],
    ),
    "copy_business_key_overlap": (
        "true",
        [
            ("both", 1, 2, 2, 4),
            ("copy_only", 1, 0, 2, 0),
            ("main_only", 1, 1, 0, 0),
            ("null_key", 0, 1, 1, 0),
        ],
    ),
    "copy_only_by_year": (
        "true",
        [(None, 1, 1, None, None), (2012, 2, 1, OLD_TIMESTAMP, OLD_TIMESTAMP)],
    ),
    "reference_integrity_audit": (
        "orphaned_rows > 0",
        [
            (LINES, "invoice_id", "invoice", 4, 0, 3, 1, 1),
            (MAIN, "invoice_detail_id", LINES, 4, 0, 3, 1, 1),
        ],
    ),
    "polymorphic_orphan_audit": (
        "true",
        [
            ("invoice", 1, "contact", 1, 0, 1, 0, 0),
            (LINES, 94, "contact", 2, 0, 1, 1, 1),
        ],
    ),
    "cascade_integrity_check": (
        "true",
        [
            ("bank", "contact_id", "contact", 1, 1),
            ("invoice_legal_hold", "parent_id", "invoice", 1, 1),
            ("sm_bill", "invoice_id", "invoice", 3, 1),
            (MAIN, "invoice_detail_id", LINES, 1, 1),
        ],
    ),
    "cascade_closure": (
        "true",
        [
            ("contact", 1, 0),
            ("bank", 1, 1),
            ("invoice", 1, 1),
            ("invoice_legal_hold", 1, 2),
            (LINES, 11, 2),
            (LINES, 12, 2),
            ("sm_bill", 0, 2),
            ("sm_bill", 1, 2),
            ("sm_bill", 2, 2),
            (MAIN, 1, 3),
        ],
    ),
    "retired_contact_dependents": (
        "table_name = 'bank'",
        [("bank", "contact_id", 1, 1, 1)],
    ),
    "marked_contact_examples": (
        "true",
        [
            ("closed_only", 1, None, None, OLD_TIMESTAMP),
            ("prefix_only", 2, "zy Court", None, RECENT_TIMESTAMP),
        ],
    ),
    "declared_foreign_keys": (
        "true",
        [(LINES, "invoice_id", "invoice", "invoice_id", 4, 2)],
    ),
    "held_invoices_at_risk": ("true", [("tier_invoice_lines", 1, 1, 2, 1, 7)]),
    "full_cleanup": (
        "rows_deleted > 0",
        [("bank", 1, 1, "APPLIED"), ("contact", 1, 1, "APPLIED")],
    ),
    "purge_audit": (
        "rows_gone > 0 OR NOT passed",
        [("bank", 2, 0, 0, 1, 1, True), ("contact", 2, 0, 0, 1, 1, True)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_results(spark, export, name):
    condition, expected = EXPECTED_RESULTS[name]
    result_df = {**REPORTS, **SIMULATIONS}[name](spark, export).drop("justification")
    assert collect_sorted_rows(result_df.filter(condition)) == sort_rows(expected)
