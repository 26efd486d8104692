"""Purge jobs for auxiliary data: orphaned rows, email content, logs and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, when, year

from shelflife.functions.dates import timestamp_ntz_literal
from shelflife.functions.measures import percent, sum_if
from shelflife.operators.frames import aggregate_to_rows
from shelflife.operators.joins import hide_partitioning
from shelflife.plans.removal import remove, remove_where, build_run_name
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import side_tables as rule
from shelflife.rules.cascades import EMAIL_CONTENT_KINDS
from shelflife.rules.side_tables import ORPHAN_KINDS
from shelflife.sources.warehouse import Warehouse

ORPHAN_COUNTS = "orphan_counts"


def purge_orphans(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Delete and list the emails, addresses, phones and notes whose contact does not exist."""
    run_name = build_run_name("orphans", policy.as_of)
    with warehouse.change(confirm) as txn:
        ledger = rule.orphans(
            warehouse, lambda level_df: txn.append(run_name, level_df)
        )
        count_aggs = (
            {"source_table": kind, "orphans": count_if(col("table_name") == kind)}
            for kind in ORPHAN_KINDS
        )
        txn.replace(ORPHAN_COUNTS, aggregate_to_rows(ledger, count_aggs))
        step_by_table = dict.fromkeys(EMAIL_CONTENT_KINDS, 1) | dict.fromkeys(
            ORPHAN_KINDS, 2
        )
        remove(txn, run_name, ledger, list(step_by_table), step_by_table)
    return ledger.selectExpr(
        "table_name AS source_table", "row_id AS record_id", "reason"
    )


def purge_email_attachments(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Delete attachments and previews of old emails, keeping the emails; report by email year."""
    run_name = build_run_name("email_content", policy.horizon(policy.attachment_years))
    content_df = rule.email_content(warehouse, policy)
    is_expired = col("expired")
    with warehouse.change(confirm) as txn:
        remove(
            txn,
            run_name,
            txn.append(run_name, content_df.filter(is_expired)),
            EMAIL_CONTENT_KINDS,
        )
    return (
        hide_partitioning(content_df, ["email_id"])
        .withColumnRenamed("table_name", "source_table")
        .groupBy("source_table", year("email_date").alias("email_year"))
        .agg(
            count_if(is_expired).alias("rows_deleted"),
            count_if(~is_expired).alias("rows_retained"),
            count_distinct(when(is_expired, col("email_id"))).alias("emails_affected"),
            sum_if(is_expired, "size_bytes").alias("bytes_freed"),
        )
    )


def purge_side_tables(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Delete rows older than the retention cutoff of each kind in ``policy.side_table_years``."""
    cutoffs = rule.horizons(policy)
    is_expired = rule.is_expired(policy)

    def build_metrics(kind: str) -> dict:
        is_kind = col("source_table") == kind
        is_deleted = is_kind & col("expired")
        is_retained = is_kind & ~col("expired")
        return {
            "source_table": kind,
            "cutoff_date": timestamp_ntz_literal(cutoffs[kind]),
            "rows_deleted": count_if(is_deleted),
            "rows_retained": count_if(is_retained),
            "percentage": percent(count_if(is_deleted), count_if(is_kind)),
            "bytes_freed": sum_if(is_deleted, "size_bytes"),
            "oldest_retained": F.min(when(is_retained, col("record_date"))),
        }

    flagged_df = warehouse.kinds(*cutoffs).withColumn("expired", is_expired)
    with warehouse.change(confirm) as txn:
        remove_where(
            txn, build_run_name("side_tables", policy.as_of), list(cutoffs), is_expired
        )
    return aggregate_to_rows(flagged_df, map(build_metrics, cutoffs))
