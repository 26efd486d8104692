"""Reports on which meter readings are eligible for deletion and whether deleting them is safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    trunc,
    when,
)

from shelflife.functions.dates import before, timestamp_ntz_literal
from shelflife.functions.logic import holds, safety_status
from shelflife.functions.measures import percent, sum_if
from shelflife.operators.frames import aggregate_to_rows, union_all
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import readings as rule
from shelflife.sources.warehouse import open_tables


def reading_cutoff_safety(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the two reading id cutoffs by the rows each covers, misses and puts at risk.

    Import dates are not monotonic in id, so no id separates old from recent readings exactly.
    ``first_recent`` is safe but misses some deletable readings; ``last_old`` covers all of them
    but also includes recent ones.
    """
    tables = open_tables(spark, folder)
    readings = tables.table("reading")
    reading_id = col("reading_id")
    cutoffs = readings.agg(
        rule.first_recent_id(policy), rule.last_old_id(policy)
    ).first()
    first_recent, last_old = (lit(cutoff).cast("bigint") for cutoff in cutoffs)

    # No metric depends on billing status above the last old id, so those rows skip the join.
    is_candidate = reading_id <= last_old
    flagged = rule.with_billed_by_guid(
        readings.filter(is_candidate), tables.table("sm_usage")
    )
    flagged = union_all([flagged, readings.filter(~holds(is_candidate))])
    is_deletable = rule.is_old(policy) & ~col("billed_by_guid")
    is_recent_unbilled = rule.is_recent(policy) & ~col("billed_by_guid")

    cutoff_rules = [
        ("first_recent", first_recent, holds(reading_id < first_recent)),
        ("last_old", last_old, holds(is_candidate)),
    ]
    return aggregate_to_rows(
        flagged,
        (
            {
                "cutoff_rule": name,
                "cutoff_id": cutoff,
                "rows_covered": count_if(is_covered),
                "deletable_covered": count_if(is_covered & is_deletable),
                "deletable_missed": count_if(~is_covered & is_deletable),
                "recent_under_cutoff": count_if(is_covered & is_recent_unbilled),
                "undated_covered": count_if(is_covered & col("date_imported").isNull()),
                "percentage": percent(count_if(is_covered & is_deletable), count("*")),
            }
            for name, cutoff, is_covered in cutoff_rules
        ),
    ).withColumn("safety_status", safety_status(col("recent_under_cutoff")))


def reading_billing_status(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Label readings dated before the retention cutoff as billed (by id) or safe to delete."""
    tables = open_tables(spark, folder)
    usage = (
        tables.table("sm_usage")
        .groupBy("reading_id")
        .agg(count("*").alias("usage_rows"), F.min("sm_usage_id").alias("sm_usage_id"))
    )
    status = when(col("usage_rows").isNull(), "SAFE_TO_DELETE").otherwise(
        "USED_FOR_BILLING"
    )
    return (
        tables.table("reading")
        .filter(before("reading_date", policy.reading_horizon))
        .join(usage, "reading_id", "left")
        .select(
            "reading_id",
            "reading_date",
            status.alias("billing_status"),
            coalesce("usage_rows", lit(0)).alias("usage_rows"),
            "sm_usage_id",
        )
    )


def billing_link_disagreement(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List the readings on which the guid and id deletion rules disagree, with the reason."""
    tables = open_tables(spark, folder)
    usage = tables.table("sm_usage")
    imported_before_cutoff = holds(rule.is_old(policy))
    read_before_cutoff = holds(before("reading_date", policy.reading_horizon))
    candidates = tables.table("reading").filter(
        imported_before_cutoff | read_before_cutoff
    )
    deletable_by_guid = imported_before_cutoff & ~col("billed_by_guid")
    deletable_by_id = read_before_cutoff & ~col("billed_by_id")
    return (
        rule.with_billed_by_id(rule.with_billed_by_guid(candidates, usage), usage)
        .filter(deletable_by_guid != deletable_by_id)
        .select(
            "reading_id",
            when(deletable_by_guid, "guid_rule")
            .otherwise("id_rule")
            .alias("deleted_by"),
            (imported_before_cutoff != read_before_cutoff).alias("dates_disagree"),
            (col("billed_by_guid") != col("billed_by_id")).alias("links_disagree"),
        )
    )


def reading_expiry_schedule(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Forecast how many currently unbilled readings each upcoming monthly cleanup will delete.

    Cleanups run at midnight on the first of the month; the next run clears the entire backlog.
    """
    tables = open_tables(spark, folder)
    just_before_as_of = timestamp_ntz_literal(policy.as_of) - expr(
        "INTERVAL 1 MICROSECOND"
    )
    next_run = add_months(trunc(just_before_as_of.cast("date"), "month"), 1)
    import_month = trunc(col("date_imported").cast("date"), "month")
    run_date = greatest(
        next_run, add_months(import_month, 12 * policy.reading_years + 1)
    )
    dated_readings = tables.table("reading").filter(col("date_imported").isNotNull())
    monthly_counts = (
        rule.filter_unbilled(dated_readings, tables.table("sm_usage"))
        .groupBy(run_date.alias("run_date"))
        .agg(
            count("*").alias("readings_due"),
            F.max("reading_id").alias("max_reading_id"),
            count_distinct("logical_unit_id").alias("units"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_window = Window.orderBy("run_date")
    return monthly_counts.withColumn(
        "cumulative_due", F.sum("readings_due").over(cumulative_window)
    )


def usage_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings with and without usage, and orphaned usage rows, joining on reading id."""
    tables = open_tables(spark, folder)
    usage = tables.table("sm_usage").groupBy(col("reading_id").alias("used_id")).count()
    joined = tables.table("reading").join(
        usage, col("reading_id") == col("used_id"), "full"
    )
    has_reading = col("reading_id").isNotNull()
    has_usage = col("count").isNotNull()
    relationships = {
        "reading_to_sm_usage": has_reading & has_usage,
        "reading_without_usage": ~has_usage,
        "usage_without_reading": ~has_reading,
    }
    return aggregate_to_rows(
        joined,
        (
            {
                "relationship": name,
                "readings": count_if(condition & has_reading),
                "usage_rows": sum_if(condition, "count"),
                "min_reading_id": F.min(when(condition, col("reading_id"))),
                "max_reading_id": F.max(when(condition, col("reading_id"))),
            }
            for name, condition in relationships.items()
        ),
    )
