"""Purge invoices and invoice lines."""

from __future__ import annotations

from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from shelflife.functions.dates import since
from shelflife.functions.measures import sum_money
from shelflife.operators.frames import union_all
from shelflife.operators.joins import flag_matches, matched, hide_partitioning
from shelflife.operators.links import (
    PARENT_KEY,
    ROW_KEY,
    rename_to_parent_key,
    collect_references,
)
from shelflife.operators.ranges import count_ids_within_cutoffs
from shelflife.plans.removal import (
    to_ledger,
    read_logged_counts,
    remove,
    build_run_name,
)
from shelflife.plans.row_archive import archiving
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules import invoices as rule
from shelflife.rules.cascades import INVOICE
from shelflife.rules.invoices import LINES_TABLE, SUBSCRIPTION_LINES_TABLE
from shelflife.sources.warehouse import Warehouse


def line_aggregates() -> list[Column]:
    """Return aggregate expressions for line count, distinct invoice count and total amount."""
    return [
        count("*").alias("line_count"),
        count_distinct("invoice_id").alias("invoices"),
        F.sum("amount").alias("total_amount"),
    ]


def purge_lines_with_holds(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Purge lines created before the horizon unless under legal hold; return totals by outcome.

    Lines without an invoice are retained because their hold status cannot be determined.
    """
    lines_df = warehouse.table(LINES_TABLE)
    held_invoices_df = rule.get_held_invoices(warehouse)
    run_name = build_run_name("invoice_lines", policy.invoice_horizon)
    with warehouse.change(confirm) as txn:
        ledger = txn.append(
            run_name,
            to_ledger(rule.get_old_lines_without_hold(warehouse, policy), LINES_TABLE),
        )
        remove(txn, run_name, ledger, [LINES_TABLE])
        held_lines_df = matched(lines_df, held_invoices_df).select("invoice_detail_id")
        txn.require_none(
            held_lines_df.join(
                txn.table(LINES_TABLE), "invoice_detail_id", "left_anti"
            ),
            "a line of a held invoice would be removed",
        )
    outcome = (
        when(col("created_date").isNull(), "undated")
        .when(since("created_date", policy.invoice_horizon), "recent")
        .when(col("invoice_id").isNull(), "no_invoice")
        .when(col("held"), "held")
        .otherwise("deleted")
    )
    flagged_df = hide_partitioning(
        flag_matches(lines_df, held_invoices_df, "held"), ["invoice_id"]
    )
    return flagged_df.groupBy(outcome.alias("outcome")).agg(*line_aggregates())


def purge_lines_by_due_date(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY, *, confirm: bool = False
) -> DataFrame:
    """Purge the lines of invoices whose bills were all due before the retention horizon.

    Dependent subscription lines are deleted too. ``kept_under_cutoff`` counts the retained rows
    that a purge by id alone would also have deleted.
    """
    names = [LINES_TABLE, SUBSCRIPTION_LINES_TABLE]
    steps = {SUBSCRIPTION_LINES_TABLE: 1, LINES_TABLE: 2}
    run_name = build_run_name("lines_by_due_date", policy.invoice_horizon)
    with warehouse.change(confirm) as txn:
        expired_df = rule.get_expired_invoice_lines(warehouse, policy)
        line_ledger = txn.append(run_name, to_ledger(expired_df, LINES_TABLE, "amount"))
        dependents_df = rule.get_dependent_subscription_lines(warehouse, line_ledger)
        subscription_ledger = txn.append(
            run_name, to_ledger(dependents_df, SUBSCRIPTION_LINES_TABLE, "amount")
        )
        counts = remove(
            txn, run_name, line_ledger.unionByName(subscription_ledger), names, steps
        )
        txn.require_none(
            rule.get_dependent_subscription_lines(txn, line_ledger),
            "a retained subscription line points at a removed invoice line",
        )
    deletion_stats_df = union_all(
        ledger.agg(
            lit(name).alias("table_name"),
            sum_money("amount").alias("amount_deleted"),
            F.max("row_id").alias("cutoff_id"),
        )
        for name, ledger in zip(names, (line_ledger, subscription_ledger))
    )
    summary_df = counts.join(deletion_stats_df, "table_name")
    return count_ids_within_cutoffs(summary_df, txn.row_ids(names), "kept_under_cutoff")


def purge_expired_invoices(
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    *,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete invoices past the archive period and their addresses, emails, lines and bills.

    A legal hold exempts an invoice and all its dependent rows; ``rows_held`` counts those rows.
    With ``archive``, deleted rows are archived in full so ``restore-invoices`` can undo the purge.
    """
    run_name = build_run_name(
        "expired_invoices", policy.horizon(policy.invoice_archive_years)
    )
    selected_table = f"{run_name}_chosen"
    reviewed_table = f"{run_name}_reviewed"
    names = INVOICE.tables
    if not warehouse.has(selected_table):
        with warehouse.change(confirm) as txn:
            invoices_df = txn.replace(
                selected_table, rule.build_aged_invoice_ledger(warehouse, policy)
            )
    else:
        invoices_df = warehouse.table(selected_table).join(
            warehouse.row_ids(["invoice"]), ROW_KEY
        )

    if warehouse.is_done(run_name):
        candidates_df = warehouse.table(reviewed_table)
        counts = read_logged_counts(warehouse, run_name)
    else:
        with warehouse.change(confirm) as txn:
            persist = partial(txn.append, reviewed_table)
            parents_df = persist(invoices_df.withColumn("invoice_id", col("row_id")))
            candidates_df = rule.with_invoice_dependents(warehouse, parents_df, persist)
            ledger = txn.append(run_name, candidates_df.filter("NOT held").drop("held"))
            with (
                archiving(txn, "invoice", ledger, INVOICE) if archive else nullcontext()
            ):
                counts = remove(txn, run_name, ledger, names, INVOICE.step_of)
            missing_df = candidates_df.filter("held").join(
                txn.row_ids(names), ROW_KEY, "left_anti"
            )
            txn.require_none(missing_df, "a row of a held invoice would be removed")
            orphaned_df = collect_references(txn, INVOICE.links).join(
                rename_to_parent_key(ledger), PARENT_KEY
            )
            txn.require_none(orphaned_df, "a retained row points at a removed one")
            txn.finish(run_name)
    held_counts = (
        candidates_df.filter("held")
        .groupBy("table_name")
        .agg(count("*").alias("rows_held"))
    )
    return counts.join(held_counts, "table_name", "left").fillna(0, ["rows_held"])
