"""Partitioning of purged tables, so later purges rewrite only partitions with deleted rows."""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    spark_partition_id,
    year,
)

from shelflife.functions.measures import select_split_points, approx_quantiles
from shelflife.sources.schemas import (
    LINE_ARCHIVE,
    LINE_DATE_COLUMNS,
    SIDE_RECORD,
    id_column,
)

# The partition column. A manifest lists each of its partition folders individually.
PARTITION_COLUMN = "table_part"
MAX_ID_PARTITIONS = 256


@dataclass(frozen=True)
class PartitionLayout:
    """Range partitioning by ID, with ``cuts`` as the inclusive upper bounds.

    ``side_record`` is instead partitioned by kind, and the invoice line archive by year.
    """

    table: str
    cuts: tuple[int, ...] = ()

    @classmethod
    def fitting(cls, table: str, df: DataFrame) -> PartitionLayout:
        """Build evenly sized ID ranges. Their number and size both scale with sqrt(row count)."""
        if table in (SIDE_RECORD, LINE_ARCHIVE):
            return cls(table)
        row_count, id_quantiles = df.agg(
            count("*"), approx_quantiles(id_column(table), MAX_ID_PARTITIONS)
        ).first()
        return cls(
            table, tuple(select_split_points(id_quantiles, 1 + isqrt(row_count) // 50))
        )

    def part_of(
        self, kind_column: str = "source_table", row_id_column: str | None = None
    ) -> Column:
        """Return a row's partition value, from the table's own columns or the given overrides."""
        if self.table == SIDE_RECORD:
            return col(kind_column)
        if self.table == LINE_ARCHIVE:
            return year(coalesce(*LINE_DATE_COLUMNS)).cast("string")

        def build_binary_search(low: int, high: int) -> str:
            if low == high:
                return f"'{low}'"
            mid = (low + high) // 2
            condition = f"{row_id_column or id_column(self.table)} <= {self.cuts[mid]}L"
            return f"if({condition}, {build_binary_search(low, mid)}, {build_binary_search(mid + 1, high)})"

        return expr(build_binary_search(0, len(self.cuts)))

    def is_scattered(self, df: DataFrame) -> bool:
        """Check whether IDs are so poorly clustered that most tasks would write many partitions."""
        if not self.cuts:
            return False
        pairs_df = (
            df.select(spark_partition_id(), self.part_of())
            .toDF("task", "part")
            .distinct()
        )
        num_files, num_tasks, num_partitions = pairs_df.agg(
            count("*"), *map(count_distinct, pairs_df.columns)
        ).first()
        return num_files > 2 * (num_tasks + num_partitions)
