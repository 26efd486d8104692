"""Age reports for invoice and subscription lines, based on bill due dates.

A subscription line references an invoice line, which references an invoice, which can have any
number of bills. The reports count (line, bill) pairs without materializing them, since the join
would fan out for invoices with many lines and many bills. Both sides are pre-aggregated per
invoice, and the pair count is the product of the two counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    format_number,
    lit,
    when,
    year,
)

from shelflife.functions.dates import after, before, classify_invalid_timestamp, since
from shelflife.functions.logic import translate
from shelflife.functions.measures import sum_money, percent, total, sum_if
from shelflife.operators.frames import (
    explode_records,
    create_local_df,
    aggregate_to_rows,
    union_all,
)
from shelflife.operators.joins import flag_matches
from shelflife.operators.ranges import count_ids_within_cutoffs
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import invoices as rule
from shelflife.rules.copy_table import COPY_TABLE
from shelflife.rules.dictionary import avg_row_bytes
from shelflife.rules.invoices import LINES_TABLE, SUBSCRIPTION_LINES_TABLE
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import open_tables

LINE_TABLES = (SUBSCRIPTION_LINES_TABLE, LINES_TABLE)


def _count_lines_per_invoice(tables: Tables) -> DataFrame:
    """Return the line count and id range per ``table_name`` and ``invoice_id``."""
    subscription_stats_df = (
        tables.labelled(SUBSCRIPTION_LINES_TABLE)
        .groupBy("invoice_detail_id")
        .agg(
            F.count("*").alias("sub_lines"),
            F.min("row_id").alias("sub_min_id"),
            F.max("row_id").alias("sub_max_id"),
        )
    )
    invoice_stats_df = (
        tables.table(LINES_TABLE)
        .join(subscription_stats_df, "invoice_detail_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("invoice_detail_id").alias("min_id"),
            F.max("invoice_detail_id").alias("max_id"),
            F.sum("sub_lines").alias("sub_lines"),
            F.min("sub_min_id").alias("sub_min_id"),
            F.max("sub_max_id").alias("sub_max_id"),
        )
    )
    metrics = ("lines", "min_id", "max_id")
    table_records = (
        {
            "table_name": table_name,
            **{metric: col(prefix + metric) for metric in metrics},
        }
        for table_name, prefix in (
            (LINES_TABLE, ""),
            (SUBSCRIPTION_LINES_TABLE, "sub_"),
        )
    )
    return invoice_stats_df.select("invoice_id", explode_records(table_records)).filter(
        col("lines") > 0
    )


def _count_bills_per_invoice(
    tables: Tables, bucket_col: str, bucket_exprs: Sequence[Column]
) -> DataFrame:
    """Return the bill count and due date range per existing invoice and ``bucket_col``.

    A bill is counted once for each expression in ``bucket_exprs`` that is non-null for it.
    """
    return (
        rule.get_invoice_bills(tables)
        .select("invoice_id", "due", explode(array(*bucket_exprs)).alias(bucket_col))
        .filter(col(bucket_col).isNotNull())
        .groupBy("invoice_id", bucket_col)
        .agg(
            F.count("*").alias("bills"),
            F.min("due").alias("first_due"),
            F.max("due").alias("last_due"),
        )
        .join(rule.invoice_ids(tables), "invoice_id")
    )


def _aggregate_line_bill_pairs(
    lines_df: DataFrame, bills_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        lines_df.join(bills_df, "invoice_id")
        .groupBy(*keys)
        .agg(
            F.sum(col("lines") * col("bills")).alias("record_count"),
            F.sum("lines").alias("distinct_lines"),
            F.sum("bills").alias("distinct_bills"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            F.min("first_due").alias("first_due"),
            F.max("last_due").alias("last_due"),
        )
    )


def _fill_missing_groups(
    stats_df: DataFrame, groups: Sequence[tuple], schema: str
) -> DataFrame:
    groups_df = create_local_df(stats_df.sparkSession, groups, schema)
    count_cols = ["record_count", "distinct_lines", "distinct_bills"]
    return groups_df.join(stats_df, groups_df.columns, "left").fillna(0, count_cols)


def _is_after_placeholder_due_date() -> Column:
    return after("due", rule.PLACEHOLDER_DUE_DATE)


def _is_valid_due_date() -> Column:
    return _is_after_placeholder_due_date() & before("due", rule.MAX_PLAUSIBLE_DUE_DATE)


def _percent_of_table_pairs() -> Column:
    total_pairs = F.sum("record_count").over(Window.partitionBy("table_name"))
    return percent(col("record_count"), total_pairs).alias("percentage")


def billing_chain_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Count subscription lines remaining after each step: line, invoice, bill, valid due date."""
    tables = open_tables(spark, folder)
    bills_df = (
        rule.get_invoice_bills(tables)
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("bills"),
            count_if(_is_valid_due_date()).alias("usable_bills"),
        )
    )
    invoices_df = rule.invoice_ids(tables).withColumn("invoices", lit(1))
    joined_df = (
        _count_lines_per_invoice(tables)
        .filter(col("table_name") == SUBSCRIPTION_LINES_TABLE)
        .join(invoices_df.join(bills_df, "invoice_id", "left"), "invoice_id", "left")
    )
    baseline_df = tables.table(SUBSCRIPTION_LINES_TABLE).agg(
        lit(1).alias("step_number"),
        F.count("*").alias("record_count"),
        F.count("*").alias("distinct_lines"),
    )
    match_counts = (lit(1), col("invoices"), col("bills"), col("usable_bills"))
    step_metrics = (
        {
            "step_number": step,
            "record_count": total(col("lines") * match_count),
            "distinct_lines": sum_if(match_count > 0, "lines"),
        }
        for step, match_count in enumerate(match_counts, start=2)
    )
    return baseline_df.unionByName(aggregate_to_rows(joined_df, step_metrics))


def chain_age_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate both line tables by the year of the bill due date."""
    tables = open_tables(spark, folder)
    bills_df = _count_bills_per_invoice(
        tables, "payment_year", [when(_is_valid_due_date(), year("due"))]
    )
    return _aggregate_line_bill_pairs(
        _count_lines_per_invoice(tables), bills_df, ["table_name", "payment_year"]
    ).select(
        "table_name",
        "payment_year",
        "record_count",
        "distinct_lines",
        _percent_of_table_pairs(),
        col("first_due").alias("earliest_due"),
        col("last_due").alias("latest_due"),
    )


def chain_retention_split(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split both line tables into deletable and retained by due date, with their id ranges."""
    tables = open_tables(spark, folder)
    category = when(since("due", policy.invoice_horizon), "RETAIN")
    bills_df = _count_bills_per_invoice(
        tables,
        "category",
        [category.when(_is_after_placeholder_due_date(), "DELETABLE")],
    )
    stats_df = _aggregate_line_bill_pairs(
        _count_lines_per_invoice(tables), bills_df, ["table_name", "category"]
    )
    groups = [
        (table_name, label)
        for table_name in LINE_TABLES
        for label in ("DELETABLE", "RETAIN")
    ]
    return _fill_missing_groups(
        stats_df, groups, "table_name string, category string"
    ).select(
        "table_name",
        "category",
        "record_count",
        "distinct_lines",
        _percent_of_table_pairs(),
        "min_id",
        "max_id",
        concat(lit("ID range: "), "min_id", lit(" to "), "max_id").alias("id_range"),
    )


def _count_old_pairs_by_period(
    tables: Tables, policy: Policy, periods: Sequence[int]
) -> DataFrame:
    """Count expired pairs per line table and retention period, and add the table's row count."""
    bucket_exprs = [
        when(
            _is_after_placeholder_due_date() & before("due", policy.horizon(years)),
            years,
        )
        for years in periods
    ]
    bills_df = _count_bills_per_invoice(tables, "retention_years", bucket_exprs)
    stats_df = _aggregate_line_bill_pairs(
        _count_lines_per_invoice(tables), bills_df, ["table_name", "retention_years"]
    )
    groups = [(table_name, years) for table_name in LINE_TABLES for years in periods]
    return (
        _fill_missing_groups(stats_df, groups, "table_name string, retention_years int")
        .withColumnRenamed("distinct_lines", "deletable_lines")
        .join(tables.row_counts(LINE_TABLES), "table_name")
        .withColumn("percentage", percent(col("deletable_lines"), col("row_count")))
    )


def chain_cutoff_ids(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    periods: Sequence[int] = rule.CANDIDATE_RETENTION_YEARS,
) -> DataFrame:
    """Find cutoff ids for both line tables by due date, and count non-deletable rows under each."""
    tables = open_tables(spark, folder)
    cutoffs_df = _count_old_pairs_by_period(tables, policy, periods).select(
        "table_name",
        "retention_years",
        "record_count",
        "deletable_lines",
        col("max_id").alias("cutoff_id"),
        col("first_due").alias("oldest_due"),
        col("last_due").alias("newest_due"),
        "percentage",
    )
    return (
        count_ids_within_cutoffs(cutoffs_df, tables.row_ids(LINE_TABLES), "covered")
        .withColumn("others_under_cutoff", col("covered") - col("deletable_lines"))
        .drop("covered")
    )


def chain_storage_savings(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    periods: Sequence[int] = rule.CANDIDATE_RETENTION_YEARS,
) -> DataFrame:
    """Estimate the source database storage freed per retention period when purging by due date."""
    tables = open_tables(spark, folder)
    row_bytes = translate(
        "table_name", {name: avg_row_bytes(tables, name) for name in LINE_TABLES}
    )
    return _count_old_pairs_by_period(tables, policy, periods).select(
        "table_name",
        "retention_years",
        "deletable_lines",
        "percentage",
        (col("row_count") * row_bytes).alias("table_bytes"),
        (col("deletable_lines") * row_bytes).alias("bytes_saved"),
    )


def undatable_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines with no matching bill, grouped by the first table where the join fails."""
    tables = open_tables(spark, folder)
    lines_df = tables.labelled(LINES_TABLE).withColumn("has_line", lit(True))
    line_keys_df = lines_df.select("invoice_detail_id", "invoice_id", "has_line")
    subscriptions_df = (
        tables.labelled(SUBSCRIPTION_LINES_TABLE)
        .groupBy("table_name", "invoice_detail_id")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .join(line_keys_df, "invoice_detail_id", "left")
    )
    totals_df = (
        union_all([subscriptions_df, lines_df.withColumn("lines", lit(1))])
        .groupBy("table_name", "has_line", "invoice_id")
        .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    )
    totals_df = flag_matches(totals_df, rule.invoice_ids(tables), "has_invoice")
    totals_df = flag_matches(
        totals_df, tables.table("sm_bill").select("invoice_id"), "has_bill"
    )
    missing_link = (
        when(col("has_line").isNull(), LINES_TABLE)
        .when(~col("has_invoice"), "invoice")
        .when(~col("has_bill"), "sm_bill")
    )
    cases = [
        (
            table_name,
            linked_table,
            (col("table_name") == table_name) & (col("missing_link") == linked_table),
        )
        for table_name in LINE_TABLES
        for linked_table in (LINES_TABLE, "invoice", "sm_bill")
        if linked_table != table_name
    ]
    return aggregate_to_rows(
        totals_df.withColumn("missing_link", missing_link),
        (
            {
                "table_name": table_name,
                "missing_link": linked_table,
                "line_count": sum_if(condition, "lines"),
                "total_amount": sum_money(when(condition, col("amount"))),
            }
            for table_name, linked_table, condition in cases
        ),
    )


def due_date_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count the invoice lines whose bills have missing, unparseable or implausible due dates."""
    tables = open_tables(spark, folder)
    issue = (
        when(col("payment_due_date").isNull(), "missing")
        .when(col("due").isNull(), classify_invalid_timestamp("payment_due_date"))
        .when(after("due", rule.MAX_PLAUSIBLE_DUE_DATE), "future")
        .when(before("due", rule.MIN_PLAUSIBLE_DUE_DATE), "too_old")
    )
    lines_df = (
        tables.labelled(LINES_TABLE)
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("row_id").alias("min_id"),
            F.max("row_id").alias("max_id"),
        )
    )
    stats_df = _aggregate_line_bill_pairs(
        lines_df, _count_bills_per_invoice(tables, "issue", [issue]), ["issue"]
    )
    issues = [("missing",), ("zero_date",), ("unreadable",), ("future",), ("too_old",)]
    return _fill_missing_groups(stats_df, issues, "issue string").select(
        "issue", "record_count", "distinct_lines", "distinct_bills"
    )


def invoice_executive_summary(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarize the key counts for the invoice cleanup decision, by line date and by due date."""
    tables = open_tables(spark, folder)
    horizon_3y = policy.horizon(3)
    horizon_5y = policy.horizon(5)
    due_dates_df = (
        rule.get_invoice_bills(tables)
        .filter(_is_after_placeholder_due_date())
        .groupBy("invoice_id")
        .agg(F.min("due").alias("due"))
        .join(rule.invoice_ids(tables), "invoice_id")
    )
    is_invoice_line = col("table_name") == LINES_TABLE
    is_expired = before("due", horizon_5y)
    line_date_metrics = {
        "total_lines": F.count("*"),
        "dated_lines": F.count(rule.line_date()),
        "undated_lines": count_if(rule.line_date().isNull()),
        "deletable_3y": count_if(before(rule.line_date(), horizon_3y)),
        "deletable_5y": count_if(before(rule.line_date(), horizon_5y)),
    }
    due_date_metrics = {
        "lines_with_due_date": sum_if(is_invoice_line & _is_valid_due_date(), "lines"),
        "deletable_5y_by_due_date": sum_if(is_invoice_line & is_expired, "lines"),
        "subscription_deletable_5y_by_due_date": sum_if(
            ~is_invoice_line & is_expired, "lines"
        ),
    }
    sections = [
        (tables.table(LINES_TABLE), line_date_metrics),
        (tables.table(SUBSCRIPTION_LINES_TABLE), {"subscription_lines": F.count("*")}),
        (tables.table(COPY_TABLE), {"copy_rows": F.count("*")}),
        (
            _count_lines_per_invoice(tables).join(due_dates_df, "invoice_id"),
            due_date_metrics,
        ),
    ]
    return union_all(
        aggregate_to_rows(
            df,
            ({"metric": name, "row_count": count} for name, count in metrics.items()),
        )
        for df, metrics in sections
    ).withColumn("formatted", format_number("row_count", 0))
