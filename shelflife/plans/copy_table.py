"""Merge the legacy copy into the main subscription table so the copy can be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from shelflife.errors import InputError
from shelflife.rules.copy_table import (
    COPY_TABLE,
    LINE_ID_COLUMN,
    MAIN_TABLE,
    VERSION_ORDER_COLUMNS,
    get_copy_only_rows,
    get_latest_versions,
)
from shelflife.sources.warehouse import Warehouse

SUPERSEDED_VERSIONS = "subscription_losing_versions"
COPY_DROPPABLE = "subscription_copy_droppable"


def migrate_copy_rows(warehouse: Warehouse, *, confirm: bool = False) -> DataFrame:
    """Insert the latest version of each id found only in the copy and return the merged table.

    Existing rows in the main table are never updated. Superseded versions are saved for review.
    The ``COPY_DROPPABLE`` step is recorded only once every id in the copy is in the merged table.
    """
    main_df = warehouse.table(MAIN_TABLE)
    copy_df = warehouse.table(COPY_TABLE)
    if set(main_df.drop("migrated").dtypes) != set(copy_df.dtypes):
        raise InputError(
            f"{MAIN_TABLE} and {COPY_TABLE} do not have the same columns and types"
        )
    new_rows_df = get_latest_versions(get_copy_only_rows(warehouse)).drop("copy_rows")
    with warehouse.change(confirm) as txn:
        if "migrated" not in main_df.columns:
            txn.replace(MAIN_TABLE, main_df.withColumn("migrated", lit(False)))
        inserted_df = txn.append(
            MAIN_TABLE, new_rows_df.withColumn("migrated", lit(True))
        )
        latest_df = inserted_df.select(
            LINE_ID_COLUMN, struct(*VERSION_ORDER_COLUMNS).alias("winner")
        )
        superseded_df = copy_df.join(latest_df, LINE_ID_COLUMN).filter(
            struct(*VERSION_ORDER_COLUMNS) != col("winner")
        )
        txn.append(SUPERSEDED_VERSIONS, superseded_df.drop("winner"))
        txn.require_none(
            get_copy_only_rows(txn), "an id of the copy is missing after the merge"
        )
        txn.finish(COPY_DROPPABLE)
        return txn.table(MAIN_TABLE)
