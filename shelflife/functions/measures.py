"""Aggregates and ratios with consistent types and rounding across all reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    to_json,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructField

MEGABYTE = 1024 * 1024
MONEY_TOTAL_TYPE = "decimal(22,2)"


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(column), lit(0))


def sum_if(condition: Column, column: Column | str) -> Column:
    """Sum ``column`` over the rows that match ``condition``, returning 0 if there are none."""
    return total(when(condition, col(column) if isinstance(column, str) else column))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of monetary amounts, or 0.00 if there are none."""
    return total(amount).cast(MONEY_TOTAL_TYPE)


def mean_amount(amount: str) -> Column:
    """Return the unrounded mean of decimal amounts; ``avg`` would round it to six places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to two decimals, or null if ``denominator`` is 0."""
    percentage = try_divide(
        numerator.cast("decimal(19,0)") * 100, denominator.cast("decimal(19,0)")
    )
    return F.round(percentage, 2).cast("decimal(5,2)")


def exceeds_percent(numerator: Column, denominator: Column, threshold: int) -> Column:
    """Check whether the unrounded ratio is strictly greater than ``threshold`` percent."""
    return numerator * 100 > denominator * threshold


def approx_quantiles(column: str, num_buckets: int) -> Column:
    """Return approximate upper bounds of equal-frequency buckets, or null if there are no rows."""
    probabilities = ", ".join(
        f"{bucket / num_buckets}D" for bucket in range(1, num_buckets + 1)
    )
    return expr(
        f"percentile_approx({column}, array({probabilities}), {10 * num_buckets})"
    )


def select_split_points(quantiles: Sequence[int] | None, num_ranges: int) -> list[int]:
    """Pick split points for at most ``num_ranges`` ranges from :func:`approx_quantiles` output."""
    num_ranges = min(num_ranges, len(quantiles or ()))
    return sorted(
        {quantiles[i * len(quantiles) // num_ranges - 1] for i in range(1, num_ranges)}
    )


def to_megabytes(size_bytes: Column) -> Column:
    """Convert bytes to megabytes, rounded half up to two decimals."""
    return F.round(size_bytes.cast("decimal(19,0)") / MEGABYTE, 2).cast("decimal(22,2)")


def row_hash(fields: Iterable[StructField]) -> Column:
    """Compute a 64-bit row hash over the given fields or schema.

    ``xxhash64`` skips nulls, so null flags are hashed as well. Nested values are hashed as JSON.
    """
    json_options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    values = [
        (
            field.name
            if isinstance(field.dataType, AtomicType)
            else to_json(field.name, json_options)
        )
        for field in fields
    ]
    return xxhash64(*values, *map(isnull, values))


def concat_distinct_names(column: Column | str) -> Column:
    """Return a group's distinct table or column names, sorted and comma-separated; null if none."""
    names = sort_array(collect_set(column))
    return when(size(names) > 0, array_join(names, ","))
