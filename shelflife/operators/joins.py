"""Joins that tolerate key skew on either side.

The right side is always reduced to one row per key before its shuffle, so a hot key there adds no
cost and the join never fans out. A hot key on the left is split across tasks by adaptive query
execution (AQE), which also broadcasts the right side if it is small at runtime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit


def hide_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows with their partitioning by ``keys`` hidden from the planner.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregate on the join key, before or after,
    shares the join's shuffle and so silently disables skew handling. ``greatest(key, key)`` has the
    same value but is a new attribute, which gives the aggregate its own shuffle.
    """
    return rows.withColumns({key: greatest(key, key) for key in keys})


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup DataFrame that has at most one row per join key."""
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(hide_partitioning(lookup_df, keys), keys, how)


def matched(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``. Null keys never match."""
    return lookup_join(rows, keys.distinct(), keys.columns, "left_semi").select(
        *rows.columns
    )


def unmatched(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join: return the rows :func:`matched` drops. Unlike ``NOT IN``, null keys are safe."""
    return lookup_join(rows, keys.distinct(), keys.columns, "left_anti").select(
        *rows.columns
    )


def flag_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a non-null boolean column indicating whether :func:`matched` would keep each row."""
    joined_df = lookup_join(
        rows, keys.distinct().withColumn(flag_col, lit(True)), keys.columns
    )
    return joined_df.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))
