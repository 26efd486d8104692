"""L1 isotonic regression: fit a non-decreasing step function on evenly spaced levels.

Absolute error is the sum, over levels, of the number of rows on the wrong side of each level. The
point where the function crosses a level can therefore be found independently, as the argmax of a
cumulative sum. Known crossings bound the remaining ones, so each pass over the rows splits every
step into ``FAN_OUT`` finer steps, until the step height is one level.

MLlib's isotonic regression is not used: it minimises squared error, so a block of outliers would
distort the fit, and its final stage runs on a single machine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from shelflife.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAN_OUT = 32
_SEGMENT_SCHEMA = (
    "step long, rise long, first_x long, total long, peak long, peak_x long"
)


class _StepFunction(NamedTuple):
    """The last ``x`` of each step and the lower bound on its level, both in ascending order."""

    ends: np.ndarray
    levels: np.ndarray


def with_monotone_estimate(
    df: DataFrame, x_col: str, y_col: str, estimate_col: str, tolerance: int
) -> DataFrame:
    """Add an estimate of the integer ``y_col`` that is non-decreasing in the unique ``x_col``.

    Rows with a null ``y_col`` also get an estimate. Levels are at most ``tolerance`` apart and the
    fit on them is exact, so the mean error is within ``tolerance`` of the optimum. Only the steps
    are collected to the driver: at most one per level, regardless of the row count.
    """
    observed_df = df.filter(col(y_col).isNotNull()).select(
        col(x_col).alias("x"), col(y_col).alias("y")
    )
    sorted_df = observed_df.repartitionByRange("x").sortWithinPartitions("x")
    sorted_df = materialize(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    min_y, max_y = sorted_df.agg(F.min("y"), F.max("y")).first()
    if min_y is None:
        return df.withColumn(estimate_col, lit(None).cast("bigint"))

    spacing = min(tolerance, (max_y - min_y) // (FAN_OUT**2 - 2) + 1)
    nearest_level = expr(f"(y - {min_y}L + {spacing // 2}L) div {spacing}L")
    quantized_df = sorted_df.select("x", nearest_level.alias("level"), "position")
    heights = [1]
    while heights[-1] * FAN_OUT <= (max_y - min_y) // spacing + 1:
        heights.append(heights[-1] * FAN_OUT)
    steps = _StepFunction(np.array([np.iinfo(np.int64).max]), np.array([0]))
    for height in reversed(heights):
        steps = _refine_steps(steps, quantized_df, height)
    step_values = np.minimum(min_y + steps.levels * spacing, max_y)

    @arrow_udf("bigint")
    def predict(xs: pa.Array) -> pa.Array:
        return pa.array(step_values[steps.ends.searchsorted(xs.to_numpy())])

    return df.withColumn(estimate_col, predict(x_col))


def _pieces(batch: pa.RecordBatch, steps: _StepFunction, height: int) -> pa.RecordBatch:
    """Aggregate consecutive rows into one segment per step and ``rise`` above the step's level.

    A row scores +1 if it is below the raised level and -1 otherwise. ``peak`` is the maximum
    cumulative score within the segment, and ``peak_x`` is the last ``x`` at which it occurs.
    """
    x, num_rows = batch["x"].to_numpy(), len(batch)
    step_indices = steps.ends.searchsorted(x)
    rises = np.arange(1, FAN_OUT)
    is_below = (batch["level"].to_numpy() - steps.levels[step_indices])[
        :, None
    ] < rises * height
    scores = np.where(is_below, 1, -1)
    cumulative_scores = scores.cumsum(axis=0)
    segment_starts = np.flatnonzero(np.diff(step_indices, prepend=-1))
    argmax_keys = cumulative_scores * num_rows + np.arange(num_rows)[:, None]
    peak, peak_row = np.divmod(
        np.maximum.reduceat(argmax_keys, segment_starts), num_rows
    )
    columns = {
        "step": step_indices[segment_starts, None],
        "rise": rises,
        "first_x": x[segment_starts, None],
        "total": np.add.reduceat(scores, segment_starts),
        "peak": peak - (cumulative_scores - scores)[segment_starts],
        "peak_x": x[peak_row],
    }
    return pa.record_batch(
        [c.ravel() for c in np.broadcast_arrays(*columns.values())], [*columns]
    )


def _refine_steps(
    steps: _StepFunction, quantized_df: DataFrame, height: int
) -> _StepFunction:
    """Split each step where the best fit crosses the multiples of ``height`` above its level."""

    def aggregate_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A task may read several files in any order, so split the batch into contiguous runs.
            boundaries = np.flatnonzero(np.diff(batch["position"].to_numpy()) != 1) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield _pieces(batch[start:end], steps, height)

    window = Window.partitionBy("step", "rise").orderBy("first_x")
    peak = F.sum("total").over(window) - col("total") + col("peak")
    crossings = (
        quantized_df.mapInArrow(aggregate_segments, _SEGMENT_SCHEMA)
        .withColumn("peak", peak)
        .filter("peak >= 0")
        .groupBy("step", "rise")
        .agg(F.max(struct("peak", "peak_x")).peak_x)
        .toArrow()
    )
    step_indices, crossing_rises, last_x_below = (
        column.to_numpy() for column in crossings.columns
    )
    ends = np.append(last_x_below, steps.ends)
    rises = np.append(crossing_rises, np.full(len(steps.ends), FAN_OUT))
    levels = np.append(steps.levels[step_indices], steps.levels) + (rises - 1) * height
    # Deduplicate steps that end at the same x: only the lowest one contains any rows.
    order = levels.argsort()
    ends, lowest_indices = np.unique(ends[order], return_index=True)
    return _StepFunction(ends, levels[order][lowest_indices])
