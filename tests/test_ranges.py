"""Tests that compare prefix scans and range operations with brute force across many blocks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelflife.operators.frames import create_local_df
from shelflife.operators.ranges import (
    flag_ids_in_ranges,
    merge_overlapping_ranges,
    range_bounds,
)
from shelflife.operators.scans import OrderedScan
from tests.comparison import collect_sorted_rows

RANGES_SCHEMA = "name string, start_id bigint, end_id bigint, batches int"
MAX_ID = 2**63 - 1


@pytest.fixture(autouse=True)
def many_blocks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_random_ranges(seed):
    rng = random.Random(seed)
    starts = [rng.randrange(-50, 1500) for _ in range(150)]
    return [
        ("a", n, n + rng.choice([-3, 0, 1, 2, 4, 9] * 12 + [400]), 1) for n in starts
    ]


def test_running_totals_span_blocks_and_reset_per_group(spark):
    values = {
        name: [n * 7 % 11 - 3 for n in range(size)]
        for name, size in (("a", 400), ("b", 9))
    }
    rows = [
        (name, n, value)
        for name, group in values.items()
        for n, value in enumerate(group)
    ]
    scan = OrderedScan.over(
        create_local_df(spark, rows, "name string, n int, v int"), "n", ["name"]
    )
    assert scan.blocks.groupBy("_block").count().agg(F.max("count")).first()[0] < 100
    totals = [total for group in values.values() for total in accumulate(group)]
    actual = collect_sorted_rows(scan.with_running_total("total", col("v")).rows)
    assert actual == [(*row, total) for row, total in zip(rows, totals)]


@pytest.mark.parametrize("seed", range(3))
def test_merged_ranges_match_islands_of_covered_ids(spark, seed):
    ranges = generate_random_ranges(seed)
    covered_ids = sorted(
        {n for _, start, end, _ in ranges for n in range(start, end + 1)}
    )
    islands = [
        [n for _, n in island]
        for _, island in groupby(enumerate(covered_ids), lambda p: p[1] - p[0])
    ]
    gaps = [
        next_island[0] - island[-1] - 1
        for island, next_island in zip(islands, islands[1:])
    ] + [None]
    starts = [start for _, start, end, _ in ranges if start <= end]
    expected = [
        ("a", island[0], island[-1], sum(start in island for start in starts), gap)
        for island, gap in zip(islands, gaps)
    ]
    merged_df = merge_overlapping_ranges(
        create_local_df(spark, ranges, RANGES_SCHEMA), "name", ["batches"]
    )
    assert collect_sorted_rows(merged_df) == expected


@pytest.mark.parametrize("seed", range(3))
def test_flags_ids_contained_in_any_range(spark, seed):
    ranges = [*generate_random_ranges(seed), ("a", 10**6, MAX_ID, 1)]
    ids = [*range(-60, 2000), MAX_ID]
    ids_df = create_local_df(spark, zip(ids), "id bigint")
    flagged_df = flag_ids_in_ranges(
        ids_df, "id", create_local_df(spark, ranges, RANGES_SCHEMA), "covered", 7 * seed
    )
    assert collect_sorted_rows(flagged_df) == [
        (n, any(start <= n <= end for _, start, end, _ in ranges)) for n in ids
    ]


def test_range_bounds_start_after_offset_and_are_capped_at_last_id(spark):
    ids_df = create_local_df(spark, zip([8, 17, 18, 30]), "id bigint")
    bounds_df = ids_df.select(*range_bounds(col("id"), lit(7), lit(30), 10))
    assert collect_sorted_rows(bounds_df) == [(8, 17), (8, 17), (18, 27), (28, 30)]
