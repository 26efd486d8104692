"""Test reading, account and community reports on a small export against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from shelflife.catalog import REPORTS
from tests.comparison import sort_rows, collect_sorted_rows
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, side, write_export

ACCOUNT_HORIZON = datetime(2018, 8, 1)
READING_HORIZON = datetime(2023, 8, 1)


def readings():
    """Build reading test data in which IDs 1 and 5 are eligible for deletion.

    Reading 2 is linked to billing by GUID only, 3 has no import date, and 4 falls exactly on the
    retention cutoff, so it counts as recent.
    """
    import_dates = [
        OLD_TIMESTAMP,
        OLD_TIMESTAMP,
        None,
        READING_HORIZON,
        OLD_TIMESTAMP,
        RECENT_TIMESTAMP,
        RECENT_TIMESTAMP,
        RECENT_TIMESTAMP,
    ]
    rows = [
        dict(
            reading_id=n,
            guid=f"g{n}",
            date_imported=imported_at,
            reading_date=imported_at or OLD_TIMESTAMP,
        )
        for n, imported_at in enumerate(import_dates, 1)
    ]
    log_entry = dict(
        table_name="reading", batch_start_id=2, batch_end_id=4, records_deleted=0
    )
    return {
        "reading": rows,
        "sm_usage": [
            {"sm_usage_id": 1, "guid": "G2"},
            {"sm_usage_id": 2, "reading_id": 5},
        ],
        "deletion_log": [{"log_id": n, **log_entry} for n in (1, 2)],
    }


def contacts():
    """Build test data for residents 1 to 3 and closed communities 11 to 14.

    Resident 1 was emailed exactly on the retention cutoff, 2 is inactive, and 3 is inactive but
    has a new active tenancy. Community 11 has a tenant, 12 has a recent batch, 13 has a legal
    hold on its root unit, and 14 has a legal hold at depth 2.
    """
    closed_fields = {
        "object_type_id": 49,
        "contact_type_id": 3,
        "last_updated_on": OLD_TIMESTAMP,
    }
    hold_attributes = [{"attribute_type": "legal HOLD", "val_integer": 1}]
    units = [
        (13, None, hold_attributes),
        (14, None, None),
        (15, 14, []),
        (16, 15, hold_attributes),
        (17, 17, None),
    ]
    columns = ("logical_unit_id", "logical_unit_parent_id", "unit_attributes")
    return {
        "contact": [
            *({"contact_id": n} for n in (1, 2, 3)),
            *(
                {"contact_id": n, "object_id": n, **closed_fields}
                for n in (11, 12, 13, 14)
            ),
        ],
        "tenant": [
            *(
                {"tenant_id": n, "contact_id": n, "to_date": str(OLD_TIMESTAMP)}
                for n in (1, 2, 3)
            ),
            {"tenant_id": 4, "contact_id": 3, "object_type_id": 49, "object_id": 11},
        ],
        "side_record": [
            side(
                "email", 1, object_type_id=1, object_id=1, record_date=ACCOUNT_HORIZON
            ),
            side(
                "note", 1, object_type_id=1, object_id=2, record_date=RECENT_TIMESTAMP
            ),
            side("batch", 1, record_date=RECENT_TIMESTAMP),
            side("contact_batch", 1, contact_id=12, parent_table="batch", parent_id=1),
            side("contact_batch", 2, contact_id=12, parent_table="batch", parent_id=1),
        ],
        "community_logical_unit": [dict(zip(columns, unit)) for unit in units],
    }


def lines():
    """Build four 1 MB invoice lines: from 2012, on the five-year cutoff, recent, and undated."""
    dates = [{"created_date": OLD_TIMESTAMP}, {"invoice_date": datetime(2020, 8, 1)}]
    dates += [{"updated_date": RECENT_TIMESTAMP, "invoice_date": OLD_TIMESTAMP}, {}]
    column_metadata = {
        "table_name": "invoice_detail",
        "column_name": "amount",
        "table_type": "BASE TABLE",
    }
    return {
        "invoice_detail": [
            {"invoice_detail_id": n, "amount": Decimal(10**n), **date_fields}
            for n, date_fields in enumerate(dates)
        ],
        "data_dictionary": [{**column_metadata, "data_bytes": 1 << 20}],
    }


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("rules"), **readings(), **contacts(), **lines()
    )


EXPECTED_RESULTS = {
    "reading_cutoff_safety": [
        ("first_recent", 4, 3, 1, 1, 0, 1, 12.5, "SAFE"),
        ("last_old", 5, 5, 2, 0, 1, 1, 25, "DANGER"),
    ],
    "billing_link_disagreement": [
        (2, "id_rule", False, True),
        (3, "id_rule", True, False),
        (5, "guid_rule", False, True),
    ],
    "post_purge_validation": [
        ("skipped", 1, 1, 1, 1, False),
        ("logged", 3, 0, None, None, True),
        ("pending", 4, 1, 5, 5, True),
    ],
    "inactive_accounts": [(2, OLD_TIMESTAMP, 1, 0), (3, OLD_TIMESTAMP, 1, 1)],
    "account_cutoff_violations": [(1, 0, 0, 0, 1, ACCOUNT_HORIZON)],
    "account_rule_conflicts": [
        (1, False, True, False, "REVIEW"),
        (2, True, True, False, "CLEAR"),
        (3, True, True, True, "REVIEW"),
    ],
    "community_blockers": [
        (11, True, 1, 0, False, False),
        (12, True, 0, 1, False, False),
        (13, True, 0, 0, True, False),
        (14, True, 0, 0, False, True),
    ],
    "legal_hold_coverage": [
        (11, 0, 0, None, False),
        (12, 0, 0, None, False),
        (13, 1, 1, 0, False),
        (14, 3, 1, 2, True),
    ],
    "unit_hierarchy_roots": [
        (13, "rooted", 13, 0),
        (14, "rooted", 14, 0),
        (15, "rooted", 14, 1),
        (16, "rooted", 14, 2),
        (17, "cyclic", None, None),
    ],
    "invoice_retention_horizons": [
        (3, "deletable", 2, 50, 11, 2),
        (3, "retain", 1, 25, 100, 1),
        (5, "deletable", 1, 25, 1, 1),
        (5, "retain", 2, 50, 110, 2),
        (7, "deletable", 1, 25, 1, 1),
        (7, "retain", 2, 50, 110, 2),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_computed_results(spark, export, name):
    assert collect_sorted_rows(REPORTS[name](spark, export)) == sort_rows(
        EXPECTED_RESULTS[name]
    )
