"""Age and amount reports for invoice lines, based on the dates stored on each line."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    lower,
    month,
    trunc,
    when,
    year,
)

from shelflife.functions.dates import before, since
from shelflife.functions.measures import MEGABYTE, mean_amount, percent
from shelflife.operators.frames import aggregate_to_rows
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.dictionary import avg_row_bytes
from shelflife.rules.invoices import CANDIDATE_RETENTION_YEARS, LINES_TABLE, line_date
from shelflife.sources.warehouse import open_tables


def invoice_age_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice line count and total amount per year; undated lines have a null year."""
    yearly_df = (
        open_tables(spark, folder)
        .table(LINES_TABLE)
        .groupBy(year(line_date()).alias("line_year"))
        .agg(count("*").alias("line_count"), F.sum("amount").alias("total_amount"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar year.
    total_lines = F.sum("line_count").over(Window.partitionBy())
    percentage = percent(col("line_count"), total_lines).alias("percentage")
    return yearly_df.select("line_year", "line_count", percentage, "total_amount")


def invoice_recent_months(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the monthly count and total amount of lines within the live retention period."""
    month_label = format_string("%04d-%02d", year("month"), month("month"))
    return (
        open_tables(spark, folder)
        .table(LINES_TABLE)
        .filter(since(line_date(), policy.horizon(policy.invoice_live_years)))
        .groupBy(trunc(line_date().cast("date"), "month").alias("month"))
        .agg(count("*").alias("line_count"), F.sum("amount").alias("total_amount"))
        .select(month_label.alias("line_month"), "line_count", "total_amount")
    )


def invoice_retention_horizons(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    periods: Sequence[int] = CANDIDATE_RETENTION_YEARS,
) -> DataFrame:
    """Compare retention periods by the line count, amount and storage each deletes and retains."""
    tables = open_tables(spark, folder)
    cases = [
        (years, category, date_predicate("line_date", policy.horizon(years)))
        for years in periods
        for category, date_predicate in (("deletable", before), ("retain", since))
    ]
    stats_df = aggregate_to_rows(
        tables.table(LINES_TABLE).withColumn("line_date", line_date()),
        (
            {
                "retention_years": years,
                "category": category,
                "line_count": count_if(condition),
                "all_lines": count("*"),
                "total_amount": F.sum(when(condition, col("amount"))),
            }
            for years, category, condition in cases
        ),
    )
    return stats_df.select(
        "retention_years",
        "category",
        "line_count",
        percent(col("line_count"), col("all_lines")).alias("percentage"),
        "total_amount",
        (col("line_count") * avg_row_bytes(tables, LINES_TABLE) / MEGABYTE).alias(
            "estimated_mb"
        ),
    )


def old_lines_recently_updated(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List lines past retention that were updated in the last year and may still be in use."""
    return (
        open_tables(spark, folder)
        .table(LINES_TABLE)
        .withColumn("origin_date", coalesce("created_date", "invoice_date"))
        .filter(before("origin_date", policy.invoice_horizon))
        .filter(since("updated_date", policy.horizon(1)))
        .select(
            "invoice_detail_id", "invoice_id", "amount", "origin_date", "updated_date"
        )
    )


def high_value_lines_by_year(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    amount_threshold: int = 10_000,
) -> DataFrame:
    """Count high-value lines per year among those older than the live retention period."""
    return (
        open_tables(spark, folder)
        .table(LINES_TABLE)
        .filter(before(line_date(), policy.horizon(policy.invoice_live_years)))
        .groupBy(year(line_date()).alias("line_year"))
        .agg(
            count("*").alias("line_count"),
            count_if(col("amount") > amount_threshold).alias("high_value_lines"),
            F.max("amount").alias("max_amount"),
            mean_amount("amount").alias("avg_amount"),
        )
    )


def invoice_access_by_day(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY, days: int = 30
) -> DataFrame:
    """Count daily audited invoice line accesses and distinct users over the last ``days`` days."""
    return (
        open_tables(spark, folder)
        .kinds("audit_log")
        .filter(since("record_date", policy.as_of - timedelta(days=days)))
        .filter(lower("body_text") == LINES_TABLE)
        .groupBy(col("record_date").cast("date").alias("access_date"))
        .agg(
            count("*").alias("access_count"),
            count_distinct("object_id").alias("unique_users"),
        )
    )
