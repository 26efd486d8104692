"""Tests that estimates stay within their error bounds of the exact results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from shelflife.policy import DEFAULT_POLICY
from shelflife.reports import estimates
from shelflife.rules.readings import deletable_readings
from shelflife.sources.tables import Export
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import OLD_TIMESTAMP, side


@pytest.fixture(params=["sample_export", "tangled_export", "empty_export"])
def export(spark, request) -> Export:
    return Export(spark, request.getfixturevalue(request.param))


def test_approx_owner_counts_within_error_bound(spark, export):
    owner_ids = defaultdict(list)
    records_df = export.table("side_record").dropna(subset="object_id")
    for table, object_type, owner_id in collect_sorted_rows(
        records_df, "source_table", "object_type_id", "object_id"
    ):
        owner_ids[table, object_type].append(owner_id)
    actual = collect_sorted_rows(estimates.approx_owner_counts(spark, export.folder))
    assert len(actual) == len(owner_ids)
    for table, object_type, row_count, estimate in actual:
        exact_count = len(set(owner_ids[table, object_type]))
        assert row_count == len(owner_ids[table, object_type])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_owner_counts_with_cardinality_above_sketch_size(spark, export_of):
    notes = [side("note", n, object_id=2**32 + n // 2 * 97) for n in range(200_000)]
    (actual,) = estimates.approx_owner_counts(
        spark, export_of(side_record=notes)
    ).collect()
    assert actual.approx_owners == pytest.approx(100_000, rel=0.05)


def test_purge_horizons_split_backlog_into_deciles(spark, export):
    timestamps = collect_sorted_values(
        deletable_readings(export, DEFAULT_POLICY), "date_imported"
    )
    actual = collect_sorted_rows(estimates.approx_purge_horizons(spark, export.folder))
    assert [percentile for percentile, _, _ in actual] == (
        list(range(10, 100, 10)) if timestamps else []
    )
    for percentile, horizon, backlog_size in actual:
        assert backlog_size == len(timestamps) and horizon in timestamps
        assert (
            100 * sum(ts < horizon for ts in timestamps)
            <= (percentile + 0.5) * backlog_size
        )
        assert (
            100 * sum(ts <= horizon for ts in timestamps)
            >= (percentile - 0.5) * backlog_size
        )


def test_sampled_estimate_is_accurate_and_deterministic(spark, export):
    deletable_count = deletable_readings(export, DEFAULT_POLICY).count()
    actual = estimates.sampled_deletion_estimate(spark, export.folder).first()
    assert actual == estimates.sampled_deletion_estimate(spark, export.folder).first()
    assert actual.total_rows == export.table("reading").count()
    assert abs(10 * actual.sampled_rows - actual.total_rows) <= 20 + 15 * math.sqrt(
        actual.total_rows
    )
    assert abs(actual.estimated_deletions - deletable_count) <= 20 + 15 * math.sqrt(
        deletable_count
    )


def to_days(timestamps):
    return np.array([(ts - OLD_TIMESTAMP) / timedelta(days=1) for ts in timestamps])


def min_isotonic_error(days):
    """Compute the mean absolute error of the optimal isotonic fit by dynamic programming."""
    levels = np.unique(days)
    cost = np.zeros(len(levels))
    for day in days:
        cost = np.minimum.accumulate(cost) + abs(levels - day)
    return cost.min() / len(days)


def assert_near_best_fit(model_df):
    rows = collect_sorted_rows(model_df)
    labeled = [(created, estimate) for _, created, estimate, _ in rows if created]
    fitted = [estimate for _, _, estimate, _ in rows]
    if not labeled:
        assert all(row[2:] == (None, None) for row in rows)
        return
    created, estimated = zip(*labeled)
    assert (
        fitted == sorted(fitted)
        and min(created) <= fitted[0]
        and fitted[-1] <= max(created)
    )
    assert all(
        expired == (estimate < datetime(2020, 8, 1)) for _, _, estimate, expired in rows
    )
    error = abs(to_days(created) - to_days(estimated)).mean()
    assert error <= min_isotonic_error(to_days(created)) + 15


def test_line_date_model_is_near_optimal(spark, export):
    model_df = estimates.line_date_model(spark, export.folder)
    assert model_df.count() == export.table("invoice_detail").count()
    assert_near_best_fit(model_df)


@pytest.mark.parametrize(
    "days_of",
    [
        pytest.param(lambda n, rng: n + rng.gauss(0, 200), id="noisy"),
        pytest.param(
            lambda n, rng: 30_000 if 500 < n < 900 else n, id="block of wild dates"
        ),
        pytest.param(
            lambda n, rng: 2_900_000 if n > 3801 else n, id="placeholders at the end"
        ),
        pytest.param(
            lambda n, rng: -730_000 if n < 2 else n, id="placeholders at the start"
        ),
        pytest.param(lambda n, rng: -n, id="falling"),
        pytest.param(lambda n, rng: 5, id="constant"),
        pytest.param(lambda n, rng: 5 if n == 70 else None, id="one date"),
        pytest.param(lambda n, rng: None, id="no date"),
    ],
)
def test_line_date_model_handles_edge_cases(spark, export_of, days_of):
    rng = random.Random(0)
    day_offsets = (days_of(n, rng) for n in range(4000))
    timestamps = (
        None if days is None else OLD_TIMESTAMP + timedelta(days)
        for days in day_offsets
    )
    lines = [
        {"invoice_detail_id": n**5, "created_date": ts}
        for n, ts in enumerate(timestamps)
    ]
    assert_near_best_fit(
        estimates.line_date_model(spark, export_of(invoice_detail=lines))
    )


def test_line_date_model_imputes_held_out_dates(spark, export_of):
    true_dates = [
        OLD_TIMESTAMP + timedelta(days=50 * math.sqrt(n)) for n in range(6000)
    ]
    lines = [
        {"invoice_detail_id": n, "created_date": ts if n % 4 else None}
        for n, ts in enumerate(true_dates)
    ]
    actual = collect_sorted_rows(
        estimates.line_date_model(spark, export_of(invoice_detail=lines))
    )
    estimated = [estimate for _, _, estimate, _ in actual[::4]]
    assert abs(to_days(estimated) - to_days(true_dates[::4])).mean() < 7


@pytest.mark.parametrize("years", [300, 1000, 2000, 9000])
def test_line_date_model_within_tolerance_for_wide_date_ranges(spark, export_of, years):
    timestamps = [
        datetime(1, 1, 1) + timedelta(days=365 * years * n / 30_000)
        for n in range(30_000)
    ]
    lines = [
        {"invoice_detail_id": n, "created_date": ts} for n, ts in enumerate(timestamps)
    ]
    actual = collect_sorted_rows(
        estimates.line_date_model(spark, export_of(invoice_detail=lines))
    )
    errors = to_days([estimate for _, _, estimate, _ in actual]) - to_days(timestamps)
    assert abs(errors).max() <= 7.5


def test_line_date_model_is_independent_of_partitioning(spark, export_of, settings):
    rng = random.Random(0)
    timestamps = [OLD_TIMESTAMP + timedelta(n + rng.gauss(0, 300)) for n in range(2000)]
    lines = [
        {"invoice_detail_id": 2**62 + n, "created_date": ts}
        for n, ts in enumerate(timestamps)
    ]
    export_dir = export_of(invoice_detail=lines)
    expected = collect_sorted_rows(estimates.line_date_model(spark, export_dir))
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert collect_sorted_rows(estimates.line_date_model(spark, export_dir)) == expected
