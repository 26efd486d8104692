"""Table size estimates for the source database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelflife.functions.measures import to_megabytes, percent
from shelflife.rules.dictionary import (
    DICTIONARY_TABLE,
    SOURCE_TABLES,
    estimate_table_sizes,
)
from shelflife.sources.warehouse import open_tables


def table_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's row count and estimated data and index size, plus a ``TOTAL`` row."""
    tables = open_tables(spark, folder)
    table_names = [name for name in SOURCE_TABLES if tables.has(name)]
    tables.require(DICTIONARY_TABLE, *table_names)
    metrics = ("row_count", "data_bytes", "index_bytes")
    size_bytes = col("data_bytes") + col("index_bytes")
    is_total = col("table_name").isNull()
    # An unpartitioned window is safe here: there is only one row per table.
    total_bytes = F.max(when(is_total, size_bytes)).over(Window.partitionBy())
    return (
        estimate_table_sizes(tables, table_names)
        .rollup("table_name")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
        .withColumns(
            {
                "total_mb": to_megabytes(size_bytes),
                "percentage": percent(size_bytes, total_bytes),
            }
        )
        .fillna("TOTAL", ["table_name"])
    )
