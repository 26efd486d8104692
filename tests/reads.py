"""Test helpers for counting the rows a job reads and capturing its physical plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting its rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each DataFrame written as Parquet, keyed by output folder."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, folder, **options):
        plans[folder] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, folder, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
