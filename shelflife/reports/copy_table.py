"""Reports that reconcile the old copy of the subscription table against the main table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    format_number,
    format_string,
    lit,
    struct,
    when,
    year,
)

from shelflife.functions.dates import days_until, timestamp_ntz_literal
from shelflife.functions.logic import any_of, translate
from shelflife.functions.measures import mean_amount, sum_money, percent, total, sum_if
from shelflife.operators.frames import aggregate_to_rows, union_all
from shelflife.operators.joins import hide_partitioning
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.copy_table import (
    COPY_TABLE,
    LINE_ID_COLUMN,
    MAIN_TABLE,
    get_copy_only_rows,
    row_date,
    get_latest_versions,
)
from shelflife.rules.dictionary import avg_row_bytes
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import open_tables

COMPARED_COLUMNS = ("amount", "created_on", "invoice_detail_id", "subscription_id")

# Thresholds on the total amount of copy-only rows, above which risk and recommendation escalate.
HIGH_RISK_AMOUNT = 100_000
MEDIUM_RISK_AMOUNT = 10_000
DO_NOT_DELETE_AMOUNT = 50_000
INVESTIGATE_AMOUNT = 1_000

_RECOMMENDED_ACTIONS = {
    "SAFE_TO_DELETE": "back the copy up and drop it",
    "MIGRATE_FIRST": "merge those rows into the main table, then drop the copy",
    "INVESTIGATE_FURTHER": "find out why the main table lacks them before deciding",
    "DO_NOT_DELETE": "keep the copy until finance has reconciled them",
}


def _union_and_group_by(tables: Tables, keys: Sequence[Column | str]) -> GroupedData:
    """Union both tables and group by ``keys``.

    Duplicate keys are partially aggregated before the shuffle, whereas a join would fan out.
    """
    return union_all(
        tables.labelled(name) for name in (MAIN_TABLE, COPY_TABLE)
    ).groupBy(*keys)


def _count_table_rows(table_name: str) -> Column:
    return count_if(col("table_name") == table_name)


def _join_copy_to_main(tables: Tables) -> DataFrame:
    """Inner join the copy to the main table on id, with the main values in a ``main`` struct."""
    main_df = tables.table(MAIN_TABLE).select(
        LINE_ID_COLUMN, struct(*COMPARED_COLUMNS).alias("main")
    )
    return tables.table(COPY_TABLE).join(main_df, LINE_ID_COLUMN)


def _differs_from_main(column: str) -> Column:
    return ~col(column).eqNullSafe(col(f"main.{column}"))


def copy_comparison_summary(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Profile the main table and the copy side by side: row counts, shared ids and date ranges."""
    agg_exprs = []
    for name in (MAIN_TABLE, COPY_TABLE):
        record_date = when(col("table_name") == name, row_date())
        agg_exprs.append(
            struct(
                _count_table_rows(name).alias("rows"),
                F.min(record_date).alias("oldest"),
                F.max(record_date).alias("newest"),
            ).alias(name)
        )
    id_stats_df = _union_and_group_by(open_tables(spark, folder), [LINE_ID_COLUMN]).agg(
        *agg_exprs
    )
    shared_count = count_if(
        (col(f"{MAIN_TABLE}.rows") > 0) & (col(f"{COPY_TABLE}.rows") > 0)
    )
    distinct_counts = {
        name: count_if(col(f"{name}.rows") > 0) for name in (MAIN_TABLE, COPY_TABLE)
    }
    return aggregate_to_rows(
        id_stats_df,
        (
            {
                "table_name": name,
                "row_count": total(f"{name}.rows"),
                "distinct_ids": distinct_count,
                "shared_ids": shared_count,
                "own_ids": distinct_count - shared_count,
                "shared_percentage": percent(shared_count, distinct_count),
                "oldest_record": F.min(f"{name}.oldest"),
                "newest_record": F.max(f"{name}.newest"),
                "days_since_newest": days_until(F.max(f"{name}.newest"), policy.as_of),
                "safe_to_drop": distinct_count == shared_count,
            }
            for name, distinct_count in distinct_counts.items()
        ),
    )


def copy_business_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the tables on the (subscription, invoice) key, which is not unique in either."""
    key_counts_df = _union_and_group_by(
        open_tables(spark, folder), ["subscription_id", "invoice_id"]
    ).agg(
        _count_table_rows(MAIN_TABLE).alias("main_rows"),
        _count_table_rows(COPY_TABLE).alias("copy_rows"),
    )
    has_full_key = col("subscription_id").isNotNull() & col("invoice_id").isNotNull()
    in_main = col("main_rows") > 0
    in_copy = col("copy_rows") > 0
    categories = {
        "both": has_full_key & in_main & in_copy,
        "main_only": has_full_key & ~in_copy,
        "copy_only": has_full_key & ~in_main,
        "null_key": ~has_full_key,
    }
    pair_count = col("main_rows") * col("copy_rows")
    return aggregate_to_rows(
        key_counts_df,
        (
            {
                "category": category,
                "distinct_keys": count_if(condition & has_full_key),
                "main_rows": sum_if(condition, "main_rows"),
                "copy_rows": sum_if(condition, "copy_rows"),
                "matching_pairs": sum_if(condition & has_full_key, pair_count),
            }
            for category, condition in categories.items()
        ),
    )


def copy_content_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count copy rows that match or differ from their main row, under two null-handling modes.

    ``null_safe`` uses null-safe equality. ``legacy`` uses a plain SQL comparison with default
    values: a null amount is treated as 0, and a null id makes an otherwise identical row
    indeterminate.
    """
    defaults = {
        "amount": lit(0),
        "created_on": timestamp_ntz_literal(datetime(1900, 1, 1)),
    }

    def legacy_differs(column: str) -> Column:
        default = defaults.get(column, lit(None))
        return coalesce(column, default) != coalesce(f"main.{column}", default)

    diff_flags_df = _join_copy_to_main(open_tables(spark, folder)).select(
        any_of(map(_differs_from_main, COMPARED_COLUMNS)).alias("null_safe"),
        any_of(map(legacy_differs, COMPARED_COLUMNS)).alias("legacy"),
    )
    cases = [
        ("null_safe", "identical", ~col("null_safe")),
        ("null_safe", "different", col("null_safe")),
        ("legacy", "identical", ~col("legacy")),
        ("legacy", "different", col("legacy")),
        ("legacy", "indeterminate", col("legacy").isNull()),
    ]
    return aggregate_to_rows(
        diff_flags_df,
        (
            {
                "comparison": comparison,
                "content_status": status,
                "record_count": count_if(condition),
                "percentage": percent(count_if(condition), count("*")),
            }
            for comparison, status, condition in cases
        ),
    )


def copy_row_differences(spark: SparkSession, folder: str) -> DataFrame:
    """List the ids whose content differs between the tables, with the columns that differ."""
    changed_cols = [
        when(bool_or(_differs_from_main(column)), column)
        for column in sorted(COMPARED_COLUMNS)
    ]
    return (
        hide_partitioning(
            _join_copy_to_main(open_tables(spark, folder)), [LINE_ID_COLUMN]
        )
        .groupBy(LINE_ID_COLUMN)
        .agg(
            count("*").alias("copy_rows"),
            count_if(any_of(map(_differs_from_main, COMPARED_COLUMNS))).alias(
                "differing_rows"
            ),
            concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .filter(col("differing_rows") > 0)
    )


def copy_only_rows(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """Return the latest version of the ``top`` lowest ids that exist only in the copy."""
    content_cols = (
        "subscription_id",
        "invoice_detail_id",
        "amount",
        "created_on",
        "updated_on",
    )
    return (
        get_latest_versions(get_copy_only_rows(open_tables(spark, folder)))
        .orderBy(LINE_ID_COLUMN)
        .limit(top)
        .select(LINE_ID_COLUMN, *content_cols, "copy_rows")
    )


def copy_only_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows that exist only in the copy, by year."""
    return (
        hide_partitioning(
            get_copy_only_rows(open_tables(spark, folder)), [LINE_ID_COLUMN]
        )
        .groupBy(year(row_date()).alias("record_year"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(LINE_ID_COLUMN).alias("distinct_ids"),
            F.min(row_date()).alias("earliest_date"),
            F.max(row_date()).alias("latest_date"),
        )
    )


def copy_drop_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend whether to drop the copy, based on the total amount of its copy-only rows."""
    tables = open_tables(spark, folder)
    copy_only_stats_df = get_copy_only_rows(tables).agg(
        count("*").alias("unique_rows"),
        sum_money("amount").alias("total_amount"),
        coalesce(mean_amount("amount"), lit(0.0)).alias("avg_amount"),
        coalesce(F.max("amount"), lit(0).cast("decimal(12,2)")).alias("max_amount"),
    )
    is_redundant = col("unique_rows") == 0
    total_amount = col("total_amount")
    risk = (
        when(is_redundant, "NONE")
        .when(total_amount > HIGH_RISK_AMOUNT, "HIGH")
        .when(total_amount > MEDIUM_RISK_AMOUNT, "MEDIUM")
        .otherwise("LOW")
    )
    recommendation = (
        when(is_redundant, "SAFE_TO_DELETE")
        .when(total_amount > DO_NOT_DELETE_AMOUNT, "DO_NOT_DELETE")
        .when(total_amount > INVESTIGATE_AMOUNT, "INVESTIGATE_FURTHER")
        .otherwise("MIGRATE_FIRST")
    )
    copy_row_count = tables.table(COPY_TABLE).agg(count("*")).scalar()
    justification = format_string(
        "%s rows worth %s exist only in the copy; %s.",
        format_number("unique_rows", 0),
        format_number(total_amount, 2),
        translate("recommendation", _RECOMMENDED_ACTIONS),
    )
    return copy_only_stats_df.withColumns(
        {
            "risk": risk,
            "recommendation": recommendation,
            "copy_bytes": copy_row_count * avg_row_bytes(tables, COPY_TABLE),
            "savings": when(is_redundant, "FULL").otherwise("PARTIAL"),
        }
    ).withColumn("justification", justification)
