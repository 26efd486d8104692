"""Running totals and maxima over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from shelflife.session import materialize


@dataclass(frozen=True)
class OrderedScan:
    """A distributed prefix scan over rows range-partitioned into blocks of roughly equal size.

    A window over an entire group sorts it in a single task. Here the window runs on each block
    independently, and only one aggregate per block is carried over to later blocks.
    """

    blocks: DataFrame
    groups: Sequence[str]
    order: str

    @classmethod
    def over(
        cls, df: DataFrame, order_col: str, group_cols: Sequence[str] = ()
    ) -> OrderedScan:
        """Range-partition ``df``. ``group_cols`` and ``order_col`` must form a unique, non-null key."""
        partitioned_df = df.repartitionByRange(*group_cols, order_col)
        # Partition bounds are sampled, so materialize the result before it is read twice.
        return cls(
            materialize(partitioned_df.withColumn("_block", spark_partition_id())),
            group_cols,
            order_col,
        )

    def with_earlier(
        self, name: str, agg_func: Callable[[Column], Column], value: Column
    ) -> OrderedScan:
        """Add ``F.sum`` or ``F.max`` of ``value`` over the group's preceding rows, null if none."""
        block_keys = [*self.groups, "_block"]
        frame = (Window.unboundedPreceding, -1)
        preceding_blocks = (
            Window.partitionBy(*self.groups).orderBy("_block").rowsBetween(*frame)
        )
        preceding_rows = (
            Window.partitionBy(*block_keys).orderBy(self.order).rowsBetween(*frame)
        )
        carry_df = (
            self.blocks.groupBy(*block_keys)
            .agg(agg_func(value).alias("_total"))
            .select(
                *block_keys,
                agg_func(col("_total")).over(preceding_blocks).alias("_carried"),
            )
        )
        within_block = col("_inside")
        carry = col("_carried")
        combined = {F.sum: within_block + carry, F.max: greatest(within_block, carry)}[
            agg_func
        ]
        blocks_df = (
            self.blocks.withColumn("_inside", agg_func(value).over(preceding_rows))
            .join(carry_df, block_keys)
            .withColumn(name, coalesce(combined, within_block, carry))
            .drop("_inside", "_carried")
        )
        return replace(self, blocks=blocks_df)

    def with_running_total(self, name: str, value: Column) -> OrderedScan:
        """Add the sum of ``value`` up to and including each row."""
        blocks_df = self.with_earlier(name, F.sum, value).blocks
        return replace(
            self, blocks=blocks_df.withColumn(name, coalesce(name, lit(0)) + value)
        )

    @property
    def rows(self) -> DataFrame:
        return self.blocks.drop("_block")
