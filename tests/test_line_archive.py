"""Tests that deletion limits, backups and purge logging apply to the invoice line archive."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from shelflife.errors import BackupRequired, LimitExceeded
from shelflife.plans.backup import back_up
from shelflife.plans.line_archive import roll_archive, tier_lines
from shelflife.plans.removal import purge_log, row_trail
from shelflife.plans.safeguards import safeguards
from shelflife.policy import DEFAULT_POLICY
from shelflife.sources.schemas import LINE_ARCHIVE
from shelflife.sources.text_dump import TextDump
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import side
from tests.stops import reopen_warehouse, stop_at_write

NEXT_YEAR_POLICY = DEFAULT_POLICY.on(date(2026, 8, 1))
YEARS_BY_ID = {1: 2018, 2: 2019, 3: 2019, 4: 2020, 5: 2021, 6: 2022, 7: 2022, 8: 2025}
EXPECTED_IDS_BY_TIER = [[7, 8], [1, 2, 3, 4, 5, 6]]


@pytest.fixture
def tiered(warehouse_of):
    """Build tiered lines: odd ids in December, even ids in January, line 1 under legal hold."""
    warehouse = warehouse_of(
        invoice_detail=[
            dict(
                invoice_detail_id=n,
                invoice_id=n,
                created_date=datetime(year, 1 + n % 2 * 11, 1),
            )
            for n, year in YEARS_BY_ID.items()
        ],
        side_record=[side("invoice_legal_hold", n, parent_id=1) for n in (1, 2)],
    )
    tier_lines(warehouse, confirm=True)
    return warehouse


def stored(warehouse):
    tier_dfs = map(reopen_warehouse(warehouse).table, ("invoice_detail", LINE_ARCHIVE))
    return [collect_sorted_values(df, "invoice_detail_id") for df in tier_dfs]


def get_partition_years(paths):
    return sorted(int(path[-4:]) for path in paths)


def test_roll_archive_rewrites_only_affected_partitions_and_logs_deletes(
    spark, tiered, tmp_path
):
    paths_before = set(tiered.paths(LINE_ARCHIVE))
    with stop_at_write("invoice_detail"):
        roll_archive(tiered, NEXT_YEAR_POLICY, confirm=True)
    assert stored(tiered) == EXPECTED_IDS_BY_TIER

    with safeguards(tiered, NEXT_YEAR_POLICY, f"{tmp_path}/backup"):
        summary_df = roll_archive(tiered, NEXT_YEAR_POLICY, confirm=True)
    assert collect_sorted_rows(
        summary_df.filter("status = 'APPLIED'").drop("status")
    ) == [
        (2018, 0, 0, 1, 0, 1),
        (2019, 0, 1, 0, 0, 1),
        (2020, 0, 0, 0, 0, 1),
        (2021, 0, 0, 0, 0, 1),
        (2022, 1, 0, 0, 0, 2),
        (2025, 0, 0, 0, 1, 0),
    ]
    roll_archive(tiered, NEXT_YEAR_POLICY, confirm=True)
    assert stored(tiered) == [[8], [1, 3, 4, 5, 6, 7]]
    assert get_partition_years(tiered.paths(LINE_ARCHIVE)) == [
        2018,
        2019,
        2020,
        2021,
        2022,
    ]
    assert get_partition_years(
        paths_before.intersection(tiered.paths(LINE_ARCHIVE))
    ) == [2018, 2020, 2021]

    archive_filter = f"table_name = '{LINE_ARCHIVE}'"
    assert collect_sorted_values(
        purge_log(tiered).filter(archive_filter), "rows_deleted"
    ) == [0, 1]
    assert collect_sorted_values(
        row_trail(tiered).filter(archive_filter), "row_id"
    ) == [2]
    backup_df = TextDump(spark, f"{tmp_path}/backup").table(LINE_ARCHIVE)
    assert (
        collect_sorted_values(backup_df, "invoice_detail_id") == EXPECTED_IDS_BY_TIER[1]
    )


def test_expiry_deletes_nothing_when_over_limit_or_missing_backup(tiered, tmp_path):
    shortened_policy = replace(
        DEFAULT_POLICY, invoice_archive_years=3, require_backup=False
    )
    with safeguards(tiered, shortened_policy):
        summary_df = roll_archive(tiered, shortened_policy, confirm=True)
        assert set(collect_sorted_values(summary_df, "status")) == {"REFUSED"}
        with pytest.raises(LimitExceeded, match=LINE_ARCHIVE):
            tier_lines(tiered, shortened_policy, confirm=True)

    back_up(tiered, f"{tmp_path}/live", ["invoice_detail"])
    for job in (roll_archive, tier_lines):
        with safeguards(tiered, NEXT_YEAR_POLICY, f"{tmp_path}/live"):
            with pytest.raises(BackupRequired, match=f"lacks {LINE_ARCHIVE}"):
                job(tiered, NEXT_YEAR_POLICY, confirm=True)
    assert stored(tiered) == EXPECTED_IDS_BY_TIER


def test_live_line_past_archive_retention_is_deleted_in_same_run(tiered):
    future_policy = replace(
        DEFAULT_POLICY.on(date(2030, 1, 1)), max_deletion_percent=100
    )
    summary_df = roll_archive(tiered, future_policy, confirm=True).filter(
        "line_year = 2022"
    )
    assert collect_sorted_rows(summary_df, "lines_moved", "lines_deleted") == [(1, 2)]
    assert stored(tiered) == [[], [1, 8]]
