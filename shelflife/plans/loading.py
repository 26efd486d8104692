"""Load tables whose date columns arrive as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelflife.functions.dates import classify_invalid_timestamp, parse_timestamp
from shelflife.operators.frames import union_all
from shelflife.session import parallel_map
from shelflife.sources.warehouse import Warehouse

TEXT_DATE_COLUMNS = {"tenant": "to_date", "sm_bill": "payment_due_date"}
QUARANTINE_TABLE = "rejected_date_texts"


def load_text_dates(warehouse: Warehouse, *, confirm: bool = False) -> DataFrame:
    """Write ``typed_tenant`` and ``typed_sm_bill``, quarantining invalid date strings.

    An invalid value becomes null; its row is kept and the load continues. Returns the quarantine
    table.
    """
    warehouse.require(*TEXT_DATE_COLUMNS)
    rejected_df = union_all(
        warehouse.labelled(name).select(
            "table_name",
            "row_id",
            col(column).alias("raw_text"),
            classify_invalid_timestamp(column).alias("problem"),
        )
        for name, column in TEXT_DATE_COLUMNS.items()
    ).dropna(subset="problem")
    with warehouse.change(confirm) as txn:

        def load_table(name: str) -> None:
            source_df = warehouse.table(name)
            column = TEXT_DATE_COLUMNS[name]
            txn.replace(
                f"typed_{name}", source_df.withColumn(column, parse_timestamp(column))
            )
            txn.require_size(f"typed_{name}", source_df)

        parallel_map(warehouse.spark, load_table, TEXT_DATE_COLUMNS)
        return txn.replace(QUARANTINE_TABLE, rejected_df)
