"""Operations on inclusive id ranges: batching, merging, membership and counts up to a cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    collect_list,
    count_if,
    element_at,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    try_add,
    when,
)

from shelflife.functions.logic import holds
from shelflife.functions.measures import total
from shelflife.operators.frames import explode_records, materialize_locally, union_all
from shelflife.operators.scans import OrderedScan


def range_bounds(
    row_id: Column, start_after: Column, last_id: Column, width: int
) -> list[Column]:
    """Return the start and end of the ``width``-sized range that contains ``row_id``.

    Ranges begin after ``start_after`` and are capped at ``last_id``. They are derived from the ids,
    so gaps between ids add no cost.
    """
    start = row_id - pmod(row_id - start_after - 1, lit(width))
    end = least(try_add(start, lit(width - 1)), last_id)
    return [start.alias("batch_start_id"), end.alias("batch_end_id")]


def merge_overlapping_ranges(
    ranges_df: DataFrame, group_col: str, measure_cols: list[str]
) -> DataFrame:
    """Merge overlapping or adjacent ``start_id`` to ``end_id`` ranges within each group.

    Each merged range has the sums of ``measure_cols`` and ``gap_after``, the number of ids missing
    before the next range.
    """
    sums = [F.sum(name).alias(name) for name in measure_cols]
    unique_starts_df = (
        ranges_df.filter(col("start_id") <= col("end_id"))
        .groupBy(group_col, "start_id")
        .agg(F.max("end_id").alias("end_id"), *sums)
    )
    gap = when(col("start_id") > col("reach"), col("start_id") - col("reach") - 1)
    starts_island = col("reach").isNull() | holds(gap > 0)
    islands_df = (
        OrderedScan.over(unique_starts_df, "start_id", [group_col])
        .with_earlier("reach", F.max, col("end_id"))
        .with_running_total("stretch", starts_island.cast("int"))
        .rows
    )
    # Gaps and islands: the first range of each island also emits the gap for the previous island.
    range_cols = {name: col(name) for name in ("start_id", "end_id", *measure_cols)}
    records = [
        {"stretch": col("stretch"), **range_cols, "gap": None},
        {
            "stretch": col("stretch") - 1,
            **dict.fromkeys(range_cols),
            "gap": when(starts_island, gap),
        },
    ]
    return (
        islands_df.select(group_col, explode_records(records))
        .filter(col("stretch") > 0)
        .groupBy(group_col, "stretch")
        .agg(
            F.min("start_id").alias("start_id"),
            F.max("end_id").alias("end_id"),
            *sums,
            F.max("gap").alias("gap_after"),
        )
        .drop("stretch")
    )


def flag_ids_in_ranges(
    df: DataFrame,
    id_col: str,
    ranges_df: DataFrame,
    flag_col: str,
    block_bits: int = 14,
) -> DataFrame:
    """Flag each row whose ``id_col`` falls within any ``start_id`` to ``end_id`` range.

    Ranges are converted to sweep-line events, the ids at which the number of open ranges changes,
    so adjacent ranges merge and a range's cost is independent of its length. Each block of ids gets
    one row with the open count at its start and the events inside it. ``df`` is then joined once,
    on the block.
    """
    endpoints = [
        {"id": col("start_id"), "opened": 1},
        {"id": try_add("end_id", lit(1)), "opened": -1},
    ]
    events_df = (
        ranges_df.filter(col("start_id") <= col("end_id"))
        .select(explode_records(endpoints))
        .groupBy("id")
        .agg(F.sum("opened").alias("opened"))
        .filter("id IS NOT NULL AND opened <> 0")
        .select(shiftright("id", block_bits).alias("_ids"), struct("*").alias("change"))
    )
    binned_df = df.withColumn("_ids", shiftright(id_col, block_bits))
    blocks_df = (
        union_all([events_df, binned_df.select("_ids").distinct()])
        .groupBy("_ids")
        .agg(
            collect_list("change").alias("_changes"),
            total("change.opened").alias("_net"),
        )
    )
    blocks_df = (
        OrderedScan.over(blocks_df, "_ids")
        .with_running_total("_open", col("_net"))
        .rows
    )
    open_range_count = aggregate(
        F.filter("_changes", lambda event: event.id <= col(id_col)),
        col("_open") - col("_net"),
        lambda acc, event: acc + event.opened,
    )
    return binned_df.join(blocks_df, "_ids").select(
        *df.columns, (open_range_count > 0).alias(flag_col)
    )


def count_ids_within_cutoffs(
    cutoffs_df: DataFrame, row_ids_df: DataFrame, count_col: str
) -> DataFrame:
    """For each ``table_name`` and ``cutoff_id``, count the table's row ids at or below the cutoff.

    ``cutoffs_df`` must be a small summary whose row count is fixed by the code, not by the data.
    Its ids become literals, so one pass over ``row_ids_df`` computes all counts without a join.
    """
    cutoffs_df = materialize_locally(cutoffs_df)
    table = col("table_name")
    row_id = col("row_id")
    bounds = [(row.table_name, lit(row.cutoff_id)) for row in cutoffs_df.collect()]
    counts = array(
        *(count_if((table == name) & (row_id <= cutoff)) for name, cutoff in bounds)
    )
    matches_cutoff = array(
        *(
            (table == name) & col("cutoff_id").eqNullSafe(cutoff)
            for name, cutoff in bounds
        )
    )
    cutoff_index = array_position(matches_cutoff, True).cast("int")
    return cutoffs_df.withColumn(
        count_col, element_at(row_ids_df.agg(counts).scalar(), cutoff_index)
    )
