"""Source database metadata, read from the data dictionary."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from shelflife.functions.measures import total
from shelflife.sources.schemas import TABLE_SCHEMAS
from shelflife.sources.tables import Tables

DICTIONARY_TABLE = "data_dictionary"
SOURCE_TABLES = tuple(name for name in TABLE_SCHEMAS if name != DICTIONARY_TABLE)


def _get_code_lookup(
    tables: Tables, table: str, code_column: str, label_column: str
) -> DataFrame:
    return (
        tables.table(DICTIONARY_TABLE)
        .filter((col("table_name") == table) & (col("column_name") == code_column))
        .select(inline("codes"))
        .filter(col("code").isNotNull())
        .groupBy(col("code").alias(code_column))
        .agg(F.min("code_name").alias(label_column))
    )


def get_contact_types(tables: Tables) -> DataFrame:
    """Return a lookup table with one ``contact_type`` name per ``contact_type_id``."""
    return _get_code_lookup(tables, "contact_type", "contact_type_id", "contact_type")


def get_object_types(tables: Tables) -> DataFrame:
    """Return a lookup table with one ``object_type`` name per ``object_type_id``."""
    return _get_code_lookup(tables, "object", "object_type_id", "object_type")


def get_base_tables(tables: Tables) -> DataFrame:
    """Return the ``name`` of every base table, excluding views."""
    columns_df = tables.table(DICTIONARY_TABLE).filter(
        col("table_type") == "BASE TABLE"
    )
    return columns_df.select(col("table_name").alias("name")).distinct()


def get_foreign_keys(tables: Tables) -> DataFrame:
    """Return the ``child`` and ``parent`` table of each declared foreign key. Pairs may repeat."""
    return (
        tables.table(DICTIONARY_TABLE)
        .select(
            col("table_name").alias("child"),
            col("referenced_table_name").alias("parent"),
        )
        .filter(col("parent").isNotNull())
    )


def avg_row_bytes(tables: Tables, table_name: str) -> Column:
    """Return the average data plus index bytes per row in the source database, or 0 if unknown."""
    columns_df = tables.table(DICTIONARY_TABLE).filter(col("table_name") == table_name)
    return columns_df.agg(total("data_bytes") + total("index_bytes")).scalar()


def estimate_table_sizes(tables: Tables, table_names: Collection[str]) -> DataFrame:
    """Return each source table's ``row_count`` and estimated ``data_bytes`` and ``index_bytes``."""
    row_counts_df = tables.row_counts(table_names)
    size_columns = ("data_bytes", "index_bytes")
    row_sizes_df = (
        tables.table(DICTIONARY_TABLE)
        .groupBy("table_name")
        .agg(*(F.sum(column).alias(column) for column in size_columns))
    )
    return row_counts_df.join(row_sizes_df, "table_name", "left").withColumns(
        {column: col("row_count") * coalesce(column, lit(0)) for column in size_columns}
    )
