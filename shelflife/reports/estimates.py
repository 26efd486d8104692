"""Low-cost estimates for purge planning, based on sketches, sampling and regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    xxhash64,
)

from shelflife.functions.dates import before, from_microseconds, to_microseconds
from shelflife.operators.monotone_fit import with_monotone_estimate
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.invoices import LINES_TABLE
from shelflife.rules.readings import deletable_readings, is_old, filter_unbilled
from shelflife.sources.schemas import DELETION_LOG, SIDE_RECORD
from shelflife.sources.warehouse import open_tables

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 kB per group.
_SKETCH_BITS = 14

# Maximum extra error of the date model relative to the optimal fit: 15 days, in microseconds.
_DATE_TOLERANCE_MICROS = 15 * 86_400 * 1_000_000


def approx_owner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct owners per source table and object type without shuffling owner ids."""
    approx_owners = hll_sketch_estimate(hll_sketch_agg("object_id", _SKETCH_BITS))
    return (
        open_tables(spark, folder)
        .table(SIDE_RECORD)
        .filter(col("object_id").isNotNull())
        .groupBy("source_table", "object_type_id")
        .agg(count("*").alias("row_count"), approx_owners.alias("approx_owners"))
    )


def approx_purge_horizons(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    percent_per_window: int = 10,
) -> DataFrame:
    """Estimate the import dates that split the reading backlog into equal maintenance windows."""
    quantiles = [
        pct / 100 for pct in range(percent_per_window, 100, percent_per_window)
    ]
    return (
        deletable_readings(open_tables(spark, folder), policy)
        .agg(
            percentile_approx("date_imported", quantiles).alias("horizons"),
            count("*").alias("backlog"),
        )
        .select(posexplode("horizons").alias("window", "horizon"), "backlog")
        .withColumn("percent_done", (col("window") + 1) * percent_per_window)
        .select("percent_done", "horizon", "backlog")
    )


def sampled_deletion_estimate(
    spark: SparkSession,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    sampling_factor: int = 10,
) -> DataFrame:
    """Estimate the number of deletable readings by checking only a sample against billing.

    About one in ``sampling_factor`` readings is selected by a hash of its id, so the sample is
    deterministic regardless of file layout.
    """
    tables = open_tables(spark, folder)
    readings_df = tables.table("reading")
    is_sampled = pmod(xxhash64("reading_id"), lit(sampling_factor)) == 0
    deletable_df = filter_unbilled(
        readings_df.filter(is_sampled & is_old(policy)), tables.table("sm_usage")
    )
    return (
        readings_df.agg(
            count("*").alias("total_rows"), count_if(is_sampled).alias("sampled_rows")
        )
        .withColumn("sampled_deletable", deletable_df.agg(count("*")).scalar())
        .withColumn("estimated_deletions", col("sampled_deletable") * sampling_factor)
    )


def batch_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of batch duration on rows deleted per table, to tune batch sizes."""
    duration_col = "execution_time_ms"
    batch_size_col = "records_deleted"
    return (
        open_tables(spark, folder)
        .table(DELETION_LOG)
        .filter(col(duration_col).isNotNull())
        .groupBy("table_name")
        .agg(
            count("*").alias("batches"),
            regr_intercept(duration_col, batch_size_col).alias("fixed_ms"),
            regr_slope(duration_col, batch_size_col).alias("ms_per_record"),
            (F.min(batch_size_col) < F.max(batch_size_col)).alias("volume_varies"),
        )
        .filter("volume_varies")
        .drop("volume_varies")
        .withColumn("predicted_ms_1000", col("fixed_ms") + 1000 * col("ms_per_record"))
    )


def line_date_model(
    spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Fit a monotonic model of creation date by invoice line id, to impute missing dates."""
    lines_df = (
        open_tables(spark, folder)
        .table(LINES_TABLE)
        .select(
            "invoice_detail_id",
            "created_date",
            to_microseconds("created_date").alias("known"),
        )
    )
    return (
        with_monotone_estimate(
            lines_df, "invoice_detail_id", "known", "estimate", _DATE_TOLERANCE_MICROS
        )
        .withColumn("estimated_date", from_microseconds(col("estimate")))
        .withColumn("likely_expired", before("estimated_date", policy.invoice_horizon))
        .drop("known", "estimate")
    )
