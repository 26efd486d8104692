"""Retention rules for invoice lines, based on their own dates or their invoice's bill due dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, when

from shelflife.functions.dates import before, parse_timestamp, since
from shelflife.functions.logic import holds
from shelflife.operators.joins import flag_matches, lookup_join, unmatched
from shelflife.operators.links import ROW_KEY, Materializer, find_descendants
from shelflife.policy import Policy
from shelflife.rules.cascades import INVOICE
from shelflife.sources.schemas import LINE_DATE_COLUMNS
from shelflife.sources.tables import Tables

LINES_TABLE = "invoice_detail"
SUBSCRIPTION_LINES_TABLE = "subscription_invoice_detail"

# Due dates up to 1900 are placeholders; those before 1990 or after 2030 are implausible.
PLACEHOLDER_DUE_DATE = datetime(1900, 1, 1)
MIN_PLAUSIBLE_DUE_DATE = datetime(1990, 1, 1)
MAX_PLAUSIBLE_DUE_DATE = datetime(2030, 1, 1)

# The retention periods, in years, that the invoice reports compare.
CANDIDATE_RETENTION_YEARS = (3, 5, 7)


def line_date() -> Column:
    """Return the first non-null value among an invoice line's own date columns."""
    return coalesce(*LINE_DATE_COLUMNS)


def line_retention_tier(policy: Policy) -> Column:
    """Classify a line as ``keep``, ``archive`` or ``delete`` by age. Undated lines are kept."""
    return (
        when(
            before(line_date(), policy.horizon(policy.invoice_archive_years)), "delete"
        )
        .when(before(line_date(), policy.horizon(policy.invoice_live_years)), "archive")
        .otherwise("keep")
    )


def invoice_ids(tables: Tables) -> DataFrame:
    """Return the ``invoice_id`` of every existing invoice."""
    return tables.kinds("invoice").select(col("record_id").alias("invoice_id"))


def get_held_invoices(tables: Tables) -> DataFrame:
    """Return the ``invoice_id`` referenced by each legal hold."""
    return tables.kinds("invoice_legal_hold").select(
        col("parent_id").alias("invoice_id")
    )


def get_invoice_bills(tables: Tables) -> DataFrame:
    """Return the bills that reference an invoice, with a ``due`` timestamp (null if unparseable)."""
    bills_df = tables.table("sm_bill").withColumn(
        "due", parse_timestamp("payment_due_date")
    )
    return bills_df.filter(col("invoice_id").isNotNull())


def expired_invoices(tables: Tables, policy: Policy) -> DataFrame:
    """Return the invoices that have bills, all with a plausible due date before the cutoff date."""
    is_expired = since("due", MIN_PLAUSIBLE_DUE_DATE) & before(
        "due", policy.invoice_horizon
    )
    return (
        get_invoice_bills(tables)
        .groupBy("invoice_id")
        .agg(bool_and(holds(is_expired)).alias("expired"))
        .filter("expired")
        .join(invoice_ids(tables), "invoice_id")
        .select("invoice_id")
    )


def get_expired_invoice_lines(tables: Tables, policy: Policy) -> DataFrame:
    """Return the lines that belong to :func:`expired_invoices`."""
    return lookup_join(
        tables.table(LINES_TABLE),
        expired_invoices(tables, policy),
        "invoice_id",
        "left_semi",
    )


def get_dependent_subscription_lines(
    tables: Tables, line_ledger_df: DataFrame
) -> DataFrame:
    """Return the subscription lines that reference the invoice lines in ``line_ledger_df``."""
    line_ids_df = line_ledger_df.select(col("row_id").alias("invoice_detail_id"))
    return tables.table(SUBSCRIPTION_LINES_TABLE).join(
        line_ids_df, "invoice_detail_id", "left_semi"
    )


def get_old_lines_without_hold(tables: Tables, policy: Policy) -> DataFrame:
    """Return lines created before the cutoff date that reference an invoice with no legal hold."""
    is_candidate = (
        before("created_date", policy.invoice_horizon) & col("invoice_id").isNotNull()
    )
    return unmatched(
        tables.table(LINES_TABLE).filter(is_candidate), get_held_invoices(tables)
    )


def build_aged_invoice_ledger(tables: Tables, policy: Policy) -> DataFrame:
    """Return the row keys of invoices older than the archive period, with a ``held`` flag."""
    is_aged = before("record_date", policy.horizon(policy.invoice_archive_years))
    ledger_df = tables.labelled("invoice").filter(is_aged).select(*ROW_KEY)
    return flag_matches(ledger_df, get_held_invoices(tables).toDF("row_id"), "held")


def with_invoice_dependents(
    tables: Tables, ledger_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Extend an invoice ledger with the row keys of dependent addresses, emails, lines and bills."""
    return ledger_df.unionByName(
        find_descendants(tables, "invoice", ledger_df, INVOICE.links, materializer)
    )
