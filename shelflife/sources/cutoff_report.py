"""Read and write the JSON report that passes cutoffs from the identify job to the purge jobs."""

from __future__ import annotations

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    explode,
    lit,
    localtimestamp,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

from shelflife.errors import InputError
from shelflife.functions.dates import timestamp_ntz_literal
from shelflife.sources import files

logger = logging.getLogger(__name__)

# A handwritten report may provide only the top-level reading_cutoff and contact_cutoff fields.
REPORT_SCHEMA = """
    generated_at timestamp_ntz,
    as_of timestamp_ntz,
    cutoffs map<string, struct<
        cutoff_id: bigint, cutoff_date: timestamp_ntz, total_rows: bigint,
        estimated_deletions: bigint, is_safe: boolean>>,
    table_stats map<string, struct<
        rows: bigint, data_mb: decimal(22,2), index_mb: decimal(22,2), total_mb: decimal(22,2)>>,
    safety_status string,
    reading_cutoff bigint,
    contact_cutoff bigint"""

_JSON_OPTIONS = {
    "pretty": "true",
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _collect_map_by_table(df: DataFrame) -> Column:
    metrics = struct(*df.drop("table_name").columns)
    return map_from_entries(sort_array(collect_list(struct("table_name", metrics))))


def require_unused_path(spark: SparkSession, path: str) -> None:
    """Raise if the path exists, since the report there may have been reviewed and approved."""
    if files.exists(spark, path):
        raise InputError(f"{path} exists already, and a report is never replaced")


def write_report(
    path: str, as_of: datetime, cutoffs_df: DataFrame, stats_df: DataFrame | None = None
) -> None:
    """Write summaries with one row per ``table_name`` as a single nested JSON document.

    Everything is computed before the file is created, so a failure leaves no partial report.
    """
    table_stats = (
        lit(None)
        if stats_df is None
        else stats_df.agg(_collect_map_by_table(stats_df)).scalar()
    )
    report_df = cutoffs_df.agg(
        _collect_map_by_table(cutoffs_df).alias("cutoffs"),
        bool_and("is_safe").alias("is_safe"),
    ).select(
        localtimestamp().alias("generated_at"),
        timestamp_ntz_literal(as_of).alias("as_of"),
        "cutoffs",
        table_stats.alias("table_stats"),
        when(col("is_safe"), "SAFE")
        .otherwise("REQUIRES_REVIEW")
        .alias("safety_status"),
    )
    report_json = report_df.select(to_json(struct("*"), _JSON_OPTIONS)).first()[0]
    files.create_text_file(cutoffs_df.sparkSession, path, report_json + "\n")


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        raise InputError(f"there is no cutoff report at {path}")
    return spark.read.json(path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report as one row per table that has a cutoff."""
    entries = explode("cutoffs").alias("table_name", "cutoff")
    cutoffs_df = _read(spark, path).select(entries, "safety_status")
    return cutoffs_df.select("table_name", "cutoff.*", "safety_status")


def read_cutoff(
    spark: SparkSession, path: str, table: str, cutoff_date: datetime
) -> int | None:
    """Return a table's cutoff ID, or ``None`` if the report found nothing to purge.

    Raises ``InputError`` if the report is missing, is malformed, has no entry for the table or was
    generated for a different cutoff date. There is no default, since 0 is a valid ID. A cutoff
    flagged for review is still returned, with a warning, because it only bounds the purge.
    """
    try:
        reports = _read(spark, path).take(2)
    except (Py4JJavaError, PySparkException) as error:
        raise InputError(f"the cutoff report {path} is malformed") from error
    if len(reports) != 1:
        raise InputError(f"{path} must hold exactly one cutoff report")
    entry = (reports[0].cutoffs or {}).get(table)
    if reports[0].safety_status == "REQUIRES_REVIEW" and not (entry and entry.is_safe):
        logger.warning(
            "%s REQUIRES_REVIEW: recent rows may lie under the %s cutoff", path, table
        )
    if entry is None or all(value is None for value in entry):
        top_level_cutoff = reports[0][f"{table}_cutoff"]
        if top_level_cutoff is None:
            raise InputError(f"the cutoff report {path} has no cutoff for {table}")
        return top_level_cutoff
    if entry.cutoff_date not in (None, cutoff_date):
        raise InputError(
            f"{path} cuts {table} off at {entry.cutoff_date}, but the policy says {cutoff_date}"
        )
    return entry.cutoff_id
