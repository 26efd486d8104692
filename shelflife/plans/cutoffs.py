"""Convert the policy's retention horizons into id cutoffs and persist them.

A cutoff is only an upper bound. Each purge still applies its full retention rule to the rows
within the cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, localtimestamp, when

from shelflife.errors import InputError
from shelflife.functions.dates import before, timestamp_ntz_literal
from shelflife.functions.logic import holds, safety_status
from shelflife.functions.measures import to_megabytes, percent
from shelflife.operators.frames import materialize_locally, union_all
from shelflife.operators.joins import matched
from shelflife.operators.ranges import count_ids_within_cutoffs
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import accounts, communities, readings
from shelflife.rules.dictionary import DICTIONARY_TABLE, estimate_table_sizes
from shelflife.sources.cutoff_report import (
    read_report,
    require_unused_path,
    write_report,
)
from shelflife.sources.tables import Tables
from shelflife.sources.warehouse import Warehouse

CUTOFF_REVIEW = "deletion_cutoffs"
CUTOFF_SCHEDULE = "scheduled_cutoffs"
PROFILED_TABLES = ("reading", "contact", "email", "invoice_detail", "address")


def identify_cutoffs(
    tables: Tables, report_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the reading and contact cutoffs, write the cutoff report and return it.

    The reading cutoff is safe by construction. The contact cutoff is safe only if no recently
    updated contact falls within it; otherwise the report flags it for review.
    """
    require_unused_path(tables.spark, report_path)
    tables.require(
        "reading",
        "sm_usage",
        "contact",
        "side_record",
        "invoice_detail",
        DICTIONARY_TABLE,
    )
    stats_df = estimate_table_sizes(tables, PROFILED_TABLES).select(
        "table_name",
        col("row_count").alias("rows"),
        to_megabytes(col("data_bytes")).alias("data_mb"),
        to_megabytes(col("index_bytes")).alias("index_mb"),
        to_megabytes(col("data_bytes") + col("index_bytes")).alias("total_mb"),
    )
    reading_cutoff_df = materialize_locally(_reading_cutoff(tables, policy))
    under_cutoff = col("reading_id") < lit(reading_cutoff_df.first().cutoff_id)
    deletable_df = readings.deletable_readings(tables, policy).filter(under_cutoff)
    reading_cutoff_df = reading_cutoff_df.withColumn(
        "estimated_deletions", deletable_df.agg(count("*")).scalar()
    )
    cutoffs_df = _compute_contact_cutoff(tables, policy).unionByName(reading_cutoff_df)
    write_report(report_path, policy.as_of, cutoffs_df, stats_df)
    return read_report(tables.spark, report_path)


def save_cutoffs(
    tables: Tables,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    names: Sequence[str] = ("reading", "contact"),
) -> DataFrame:
    """Write the minimal cutoff report the purges need, using one column-pruned scan per table."""
    cutoff_fns = {"reading": _reading_cutoff, "contact": _compute_contact_cutoff}
    if not set(names) <= cutoff_fns.keys():
        raise InputError(f"only {' and '.join(cutoff_fns)} have a cutoff in the report")
    require_unused_path(tables.spark, report_path)
    write_report(
        report_path,
        policy.as_of,
        union_all(cutoff_fns[n](tables, policy) for n in names),
    )
    return read_report(tables.spark, report_path)


def _reading_cutoff(tables: Tables, policy: Policy) -> DataFrame:
    return tables.table("reading").agg(
        lit("reading").alias("table_name"),
        readings.first_recent_id(policy).alias("cutoff_id"),
        timestamp_ntz_literal(policy.reading_horizon).alias("cutoff_date"),
        count("*").alias("total_rows"),
        lit(True).alias("is_safe"),
    )


def _compute_contact_cutoff(tables: Tables, policy: Policy) -> DataFrame:
    cutoff_id = communities.max_retired_id(policy)
    first_recent_id = F.min(
        when(communities.is_recently_updated(policy), col("contact_id"))
    )
    return tables.table("contact").agg(
        lit("contact").alias("table_name"),
        cutoff_id.alias("cutoff_id"),
        timestamp_ntz_literal(policy.community_horizon).alias("cutoff_date"),
        count("*").alias("total_rows"),
        count_if(communities.is_retired(policy)).alias("estimated_deletions"),
        (~holds(first_recent_id <= cutoff_id)).alias("is_safe"),
    )


def review_cutoffs(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Save the cutoff, deletion count and safety status for readings, accounts and communities.

    Unlike the faster :func:`identify_cutoffs`, this applies every exclusion and counts the rows
    that a purge by id alone would wrongly delete.
    """
    review_df = _review_reading_cutoff(warehouse, policy).unionByName(
        _review_contact_cutoff(warehouse, policy)
    )
    result_df = review_df.select(
        "table_name",
        "cutoff_id",
        "cutoff_date",
        "estimated_deletions",
        percent(col("estimated_deletions"), col("total_rows")).alias("percentage"),
        "recent_under_cutoff",
        safety_status(col("recent_under_cutoff")).alias("safety_status"),
        localtimestamp().alias("created_at"),
    )
    with warehouse.change(confirm) as txn:
        return txn.replace(CUTOFF_REVIEW, result_df).drop("created_at")


def _review_reading_cutoff(tables: Tables, policy: Policy) -> DataFrame:
    readings_df = tables.table("reading")
    cutoff, total_rows = readings_df.agg(
        readings.last_old_id(policy), count("*")
    ).first()
    cutoff_id = lit(cutoff).cast("bigint")
    within_cutoff_df = readings_df.filter(col("reading_id") <= cutoff_id)
    return readings.filter_unbilled(within_cutoff_df, tables.table("sm_usage")).agg(
        lit("reading").alias("table_name"),
        cutoff_id.alias("cutoff_id"),
        timestamp_ntz_literal(policy.reading_horizon).alias("cutoff_date"),
        count_if(readings.is_old(policy)).alias("estimated_deletions"),
        count_if(readings.is_recent(policy)).alias("recent_under_cutoff"),
        lit(total_rows).alias("total_rows"),
    )


def _review_contact_cutoff(tables: Tables, policy: Policy) -> DataFrame:
    contacts_df = tables.labelled("contact")
    rules = [
        (
            "contact_accounts",
            policy.account_horizon,
            accounts.inactive_contacts(tables, policy),
            matched(
                contacts_df,
                accounts.get_recent_activity(tables, policy).select("contact_id"),
            ),
        ),
        (
            "contact_communities",
            policy.community_horizon,
            communities.closed_contacts(tables, policy),
            contacts_df.filter(communities.is_recently_updated(policy)),
        ),
    ]
    cutoffs_df = union_all(
        candidates_df.agg(
            lit(name).alias("table_name"),
            F.max("contact_id").alias("cutoff_id"),
            timestamp_ntz_literal(horizon).alias("cutoff_date"),
            count("*").alias("estimated_deletions"),
        )
        for name, horizon, candidates_df, _ in rules
    )
    recent_df = union_all(
        df.withColumn("table_name", lit(name)) for name, *_, df in rules
    )
    review_df = count_ids_within_cutoffs(cutoffs_df, recent_df, "recent_under_cutoff")
    return review_df.withColumn("total_rows", contacts_df.agg(count("*")).scalar())


def update_cutoff_schedule(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    names: Sequence[str] | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Recompute age cutoffs for the given tables (default: all) and upsert them by table name."""
    retention_rules = {
        "reading": ("date_imported", policy.reading_years),
        "contact": ("last_updated_on", policy.account_years),
        "invoice_detail": ("created_date", policy.invoice_years),
        **{
            table: ("record_date", years)
            for table, years in policy.side_table_years.items()
        },
    }
    names = list(names or retention_rules)
    if unknown := sorted(set(names) - retention_rules.keys()):
        raise InputError(f"the policy has no retention period for {', '.join(unknown)}")

    def compute_cutoff(name: str) -> DataFrame:
        date_column, years = retention_rules[name]
        expired_df = warehouse.labelled(name).filter(
            before(date_column, policy.horizon(years))
        )
        return expired_df.agg(
            lit(name).alias("table_name"),
            timestamp_ntz_literal(policy.as_of).alias("as_of"),
            timestamp_ntz_literal(policy.horizon(years)).alias("cutoff_date"),
            F.max("row_id").alias("cutoff_id"),
            count("*").alias("candidates"),
        )

    cutoff_dfs = [compute_cutoff(name) for name in names]
    if warehouse.has(CUTOFF_SCHEDULE):
        cutoff_dfs.append(
            warehouse.table(CUTOFF_SCHEDULE).filter(~col("table_name").isin(names))
        )
    with warehouse.change(confirm) as txn:
        return txn.replace(CUTOFF_SCHEDULE, union_all(cutoff_dfs))
