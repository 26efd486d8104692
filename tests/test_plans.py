"""Tests that expensive reports minimize scans and shuffles of large tables."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelflife.plans.rehearsals import dry_run_plan
from shelflife.reports.integrity import reference_integrity_audit
from shelflife.reports.progress import post_purge_validation
from shelflife.reports.purge_review import (
    PURGES,
    deletion_limit_gate,
    held_invoices_at_risk,
)
from tests.comparison import get_shuffle_columns


@pytest.fixture
def frames_of(spark, tangled_export, settings, monkeypatch):
    """Run a query with auto-broadcast off; return the DataFrames it writes, then its result."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def capture_and_write(writer, *args, **kwargs):
        # Force planning now: the scratch files it reads may be deleted before the query ends.
        plan_of(writer._df)
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def run_query(query):
        result_df = query(spark, tangled_export)
        return [*written_dfs, result_df]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return run_query


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_validation_shuffles_readings_twice_without_materializing_them(frames_of):
    *written_dfs, result_df = frames_of(post_purge_validation)
    assert not any("guid" in plan_of(df) for df in written_dfs)
    shuffles = [
        columns
        for df in (*written_dfs, result_df)
        for columns in get_shuffle_columns(df)
    ]
    assert sum("reading_id" in columns for columns in shuffles) == 2


def test_dry_run_evaluates_account_rule_once(frames_of):
    plans = "\n".join(map(plan_of, frames_of(dry_run_plan)))
    assert len(re.findall(r"FileScan parquet \[[^]]*to_date", plans)) == 1


def test_reference_audit_scans_side_records_twice(frames_of):
    (result_df,) = frames_of(reference_integrity_audit)
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*source_table", plan_of(result_df)))
        == 2
    )


def count_scans_with_column(column, dfs):
    plans = "\n".join(map(plan_of, dfs))
    return len(re.findall(rf"FileScan parquet \[[^\]]*\b{column}#", plans))


def test_deletion_limit_check_evaluates_owner_rules_once_and_shares_traversal(
    frames_of,
):
    purges = [
        name
        for name in PURGES
        if re.search("targets|accounts|contacts|communities", name)
    ]
    closed_df, owners_df, *level_dfs, _ = frames_of(
        partial(deletion_limit_gate, purges=purges)
    )
    assert (
        len(purges) == 6
        and count_scans_with_column("to_date", [closed_df, owners_df]) == 3
    )
    assert [
        count_scans_with_column("source_table", [level_df]) for level_df in level_dfs
    ] == [1, 1, 1]


def test_legal_hold_review_scans_invoice_lines_once_and_skips_emails(frames_of):
    lines_df, owners_df, result_df = frames_of(held_invoices_at_risk)
    assert "invoice_legal_hold" in plan_of(lines_df)
    downstream_inputs = {
        Path(file).name for df in (owners_df, result_df) for file in df.inputFiles()
    }
    assert "invoice_detail.parquet" not in downstream_inputs
    assert count_scans_with_column(
        "source_table", [owners_df]
    ) == 1 and "email" not in plan_of(owners_df)
