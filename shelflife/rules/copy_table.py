"""Rules for the subscription table and its legacy copy, which has duplicates and no primary key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from shelflife.operators.joins import hide_partitioning
from shelflife.sources.tables import Tables

MAIN_TABLE = "subscription_invoice_detail"
COPY_TABLE = "subscription_invoice_detail_1"
LINE_ID_COLUMN = "subscription_invoice_detail_id"

# Deduplication keeps the version that sorts highest by these columns. Nulls sort lowest.
VERSION_ORDER_COLUMNS = (
    "updated_on",
    "created_on",
    "amount",
    "subscription_id",
    "invoice_detail_id",
    "invoice_id",
)


def row_date() -> Column:
    """Return a subscription line's creation date, falling back to its update date."""
    return coalesce("created_on", "updated_on")


def get_copy_only_rows(tables: Tables) -> DataFrame:
    """Return the copy table's rows whose ID is not in the main table, including duplicates."""
    return tables.table(COPY_TABLE).join(
        tables.table(MAIN_TABLE).select(LINE_ID_COLUMN), LINE_ID_COLUMN, "left_anti"
    )


def get_latest_versions(copy_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest whole row per ID, with the ID's row count as ``copy_rows``.

    Uses an aggregate rather than a ranking window so duplicates are combined before the shuffle.
    """
    return (
        hide_partitioning(copy_df, [LINE_ID_COLUMN])
        .groupBy(LINE_ID_COLUMN)
        .agg(
            F.max(struct(*VERSION_ORDER_COLUMNS)).alias("version"),
            count("*").alias("copy_rows"),
        )
        .select(LINE_ID_COLUMN, "version.*", "copy_rows")
    )
