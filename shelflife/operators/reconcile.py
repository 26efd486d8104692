"""Row-level reconciliation of two table snapshots against an audit trail.

Every row is hashed, and the comparison then runs in three stages, each on less data than the last.
First, row counts and hash sums are compared per bucket of adjacent ids, excluding the logged rows.
Next, individual ids are compared, but only within mismatched buckets. Finally, full rows are read
only for the ids whose hashes differ, to identify the changed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from shelflife.functions.measures import row_hash, total
from shelflife.operators.frames import collect_scalar, union_all
from shelflife.operators.joins import lookup_join, hide_partitioning
from shelflife.operators.links import ROW_KEY
from shelflife.session import materialize
from shelflife.sources.schemas import group_by_physical_table
from shelflife.sources.tables import Tables

# Sets of bucket ids are broadcast to every task, so the number of buckets is capped.
BUCKETS = 1 << 20

_FINDING_CONDITIONS = {
    "unlogged_loss": "before_rows > 0 AND after_rows = 0 AND trail_rows = 0",
    "logged_survivor": "before_rows > 0 AND after_rows > 0 AND trail_rows > 0",
    "unknown_logged": "before_rows = 0 AND trail_rows > 0",
    "added": "before_rows = 0 AND after_rows > 0",
    "repeated": "after_rows > 1",
    "changed": "before_rows > 0 AND after_rows > 0 AND versions_differ",
}


def _row_counts_by_side(*sides: str) -> list[Column]:
    return [count_if(col("side") == side).alias(f"{side}_rows") for side in sides]


def _filter_to_buckets(rows: DataFrame, buckets_df: DataFrame) -> DataFrame:
    return rows.join(
        broadcast(buckets_df.select("bucket").distinct()), "bucket", "left_semi"
    )


@dataclass(frozen=True)
class Reconciliation:
    """Compares physical or logical tables ``before`` and ``after`` a purge with its audit trail.

    Ids must be unique in ``before``. They may be duplicated in ``after`` and in ``trail``.
    """

    before: Tables
    after: Tables
    trail: DataFrame
    names: Sequence[str]

    def _fields(self, physical_table: str) -> list[StructField]:
        after_columns = self.after.table(physical_table).columns
        return [
            field
            for field in self.before.table(physical_table).schema
            if field.name in after_columns
        ]

    def _hashed(self) -> DataFrame:
        """Return the ``side``, ``content`` hash and ``bucket`` of every row and audit trail entry.

        A purge deletes old rows, whose ids are clustered, so buckets hold contiguous id ranges. The
        ranges widen with the row count so that there are always far fewer ranges than buckets.
        """
        snapshot_dfs = [
            tables.labelled(*names).select(
                *ROW_KEY,
                lit(side).alias("side"),
                row_hash(self._fields(physical_table)).alias("content"),
            )
            for side, tables in (("before", self.before), ("after", self.after))
            for physical_table, names in group_by_physical_table(self.names).items()
        ]
        logged_df = self.trail.select(*ROW_KEY, lit("trail").alias("side"))
        range_bits = (
            6 + (self.before.row_ids(self.names).count() // BUCKETS).bit_length()
        )
        range_hash = xxhash64("table_name", shiftright("row_id", range_bits))
        return union_all([*snapshot_dfs, logged_df]).withColumn(
            "bucket", pmod(range_hash, BUCKETS)
        )

    def suspects(self) -> DataFrame:
        """Return the hashed rows of buckets with differences the audit trail does not explain."""
        hashed_df = materialize(self._hashed())
        side = col("side")
        logged_df = hashed_df.filter(side == "trail").distinct()
        # Join only the buckets that appear in the audit trail to avoid shuffling the rest.
        candidates_df = _filter_to_buckets(
            hashed_df.filter(side == "before"), logged_df
        )
        deleted_df = candidates_df.join(logged_df, ROW_KEY, "left_semi").withColumn(
            "side", lit("gone")
        )
        content_hash = col("content").cast("decimal(28,0)")
        checksum_diff = total(
            when(side == "before", content_hash).otherwise(-content_hash)
        ).alias("balance")
        bucket_stats_df = materialize(
            union_all([hashed_df.filter(side != "trail"), logged_df, deleted_df])
            .groupBy("bucket", "table_name")
            .agg(
                *_row_counts_by_side("before", "after", "trail", "gone"), checksum_diff
            )
        )
        is_mismatch = "before_rows <> after_rows + gone_rows OR gone_rows <> trail_rows OR balance <> 0"
        # The audit trail may reference tables that have no rows in either snapshot.
        non_empty_df = bucket_stats_df.filter("before_rows + after_rows > 0")
        in_scope = col("table_name").isin(
            collect_scalar(non_empty_df, collect_set("table_name"))
        )
        return _filter_to_buckets(
            hashed_df.filter(in_scope), bucket_stats_df.filter(is_mismatch)
        )

    def _changed_columns(self, changed: DataFrame) -> DataFrame:
        """For each id in ``changed``, list the columns that differ in any of its rows."""

        def diff_table(physical_table: str, names: list[str]) -> DataFrame:
            columns = sorted(field.name for field in self._fields(physical_table))
            old_df, new_df = (
                tables.labelled(*names)
                .join(changed, ROW_KEY, "left_semi")
                .select(*ROW_KEY, struct(*columns).alias(side))
                for side, tables in (("old", self.before), ("new", self.after))
            )
            changed_names = (
                when(bool_or(~col("old")[name].eqNullSafe(col("new")[name])), name)
                for name in columns
            )
            joined_df = hide_partitioning(
                lookup_join(new_df, old_df, ROW_KEY, "inner"), ROW_KEY
            )
            return joined_df.groupBy(*ROW_KEY).agg(
                concat_ws(",", *changed_names).alias("columns")
            )

        names = collect_scalar(changed, collect_set("table_name")) or self.names[:1]
        return union_all(
            diff_table(*group) for group in group_by_physical_table(names).items()
        )

    def findings(self) -> DataFrame:
        """Return one row per ``table_name``, ``row_id`` and applicable ``finding``.

        The findings are ``unlogged_loss``, ``logged_survivor``, ``unknown_logged`` (absent before),
        ``added``, ``repeated`` and ``changed``, which also sets ``changed_columns``. ``after_rows``
        and ``trail_rows`` count the id's rows in ``after`` and ``trail``. Comparison is exact and
        null-safe, including inside arrays. Columns present in only one snapshot are ignored.
        """
        finding_names = array(
            *(
                when(expr(condition), name)
                for name, condition in _FINDING_CONDITIONS.items()
            )
        )
        hashes_differ = F.min("content") != F.max("content")
        findings_df = materialize(
            self.suspects()
            .groupBy(*ROW_KEY)
            .agg(
                *_row_counts_by_side("before", "after", "trail"),
                hashes_differ.alias("versions_differ"),
            )
            .withColumn("finding", explode(finding_names))
            .dropna(subset="finding")
        )
        is_changed = col("finding") == "changed"
        changed_columns_df = self._changed_columns(
            findings_df.filter(is_changed).select(*ROW_KEY)
        )
        return findings_df.join(changed_columns_df, ROW_KEY, "left").select(
            "table_name",
            "row_id",
            "finding",
            "after_rows",
            "trail_rows",
            when(is_changed, col("columns")).alias("changed_columns"),
        )
