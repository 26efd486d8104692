"""Helpers for building and combining report DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local relation, which needs no Python workers and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_scalar(df: DataFrame, aggregate: Column) -> Any:
    """Collect one aggregate as a Python value, which later scans can push down as a literal."""
    return df.agg(aggregate).first()[0]


def materialize_locally(summary_df: DataFrame) -> DataFrame:
    """Collect a summary to the driver as a local relation, so that reuse does not recompute it.

    Use only when the row count is fixed by the code, such as one row per purged table.
    """
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def _record_array(records: Iterable[Mapping[str, Any]]) -> Column:
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record of columns or literals. Use in ``select``."""
    return inline(_record_array(records))


def aggregate_to_rows(df: DataFrame, records: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Return one report row per record of aggregates and labels, in a single pass over ``df``.

    A union of aggregates would scan once per output row, and a ``groupBy`` would drop empty groups.
    """
    return df.agg(_record_array(records).alias("records")).select(inline("records"))
