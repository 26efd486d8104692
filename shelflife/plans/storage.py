"""Compact purged tables and measure the storage reclaimed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide

from shelflife.functions.measures import total, sum_if
from shelflife.operators.frames import materialize_locally, collect_scalar, union_all
from shelflife.session import parallel_map
from shelflife.sources.layout import PartitionLayout
from shelflife.sources.schemas import key_columns
from shelflife.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024


def _list_file_sizes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``length`` of each data file without reading its contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(paths).select("length")


def compact_tables(
    warehouse: Warehouse, names: Sequence[str], file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite tables as evenly sized files sorted by id.

    A purge leaves the oldest files nearly empty, and a join can shuffle rows out of order. Sorted
    files compress better, and later purges can skip them by their id range.
    """
    with warehouse.change() as txn:

        def compact_table(table_name: str) -> None:
            df = warehouse.table(table_name)
            key_cols = key_columns(table_name)
            file_sizes_df = _list_file_sizes(txn.spark, warehouse.paths(table_name))
            file_count = max(
                1,
                math.ceil(collect_scalar(file_sizes_df, total("length")) / file_bytes),
            )
            repartitioned_df = df.repartitionByRange(file_count, *key_cols)
            sorted_df = repartitioned_df.sortWithinPartitions(*key_cols)
            txn.rewrite(
                PartitionLayout.fitting(table_name, df), None, lambda _: sorted_df
            )
            txn.require_size(table_name, df)

        parallel_map(warehouse.spark, compact_table, names)


def reclaim_storage(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Compact tables and compare their row, file and byte counts as exported, purged and compacted.

    Compaction saves space even if no rows were deleted, so the export is also compacted in scratch
    space as a baseline. That saving is ``bytes_by_encoding``; only the rest is due to the purge.
    Space is freed once the exported copies and ``warehouse.superseded()`` have been removed.
    """
    paths_by_stage = {"before": {name: [warehouse.export.path(name)] for name in names}}
    paths_by_stage["purged"] = {name: warehouse.paths(name) for name in names}
    compact_tables(warehouse, names)
    paths_by_stage["compacted"] = {name: warehouse.paths(name) for name in names}

    row_counts_df = materialize_locally(
        warehouse.export.stored_sizes(names)
        .toDF("table_name", "rows_before")
        .join(
            warehouse.stored_sizes(names).toDF("table_name", "rows_after"), "table_name"
        )
    )
    purged_tables = [
        row.table_name
        for row in row_counts_df.filter("rows_after < rows_before").collect()
    ]
    baseline = Warehouse.temporary(warehouse.spark, warehouse.export.folder)
    compact_tables(baseline, purged_tables)
    paths_by_stage["reencoded"] = paths_by_stage["compacted"] | {
        name: baseline.paths(name) for name in purged_tables
    }

    file_sizes_df = union_all(
        _list_file_sizes(warehouse.spark, paths).withColumns(
            {"table_name": lit(name), "stage": lit(stage)}
        )
        for stage, paths_by_table in paths_by_stage.items()
        for name, paths in paths_by_table.items()
    )
    table_sizes_df = file_sizes_df.groupBy("table_name").agg(
        *(
            count_if(col("stage") == stage).alias(f"files_{stage}")
            for stage in paths_by_stage
        ),
        *(
            sum_if(col("stage") == stage, "length").alias(f"bytes_{stage}")
            for stage in paths_by_stage
        ),
    )
    purge_savings = col("bytes_reencoded") - col("bytes_compacted")
    return row_counts_df.join(table_sizes_df, "table_name").withColumns(
        {
            "bytes_reclaimed": col("bytes_before") - col("bytes_compacted"),
            "bytes_by_encoding": col("bytes_before") - col("bytes_reencoded"),
            "bytes_by_purge": purge_savings,
            "percent_by_purge": F.round(
                try_divide(100 * purge_savings, "bytes_reencoded"), 2
            ),
        }
    )
