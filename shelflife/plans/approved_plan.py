"""Execution of exactly the deletions approved by a saved dry run, in logged batches.

The dry run stores the id and batch of every row it counts, along with an approval token: a hash of
the cutoffs and input files. Execution proceeds only if the current token is recorded in the
warehouse. Each step commits the token for its resulting state, so an interrupted run can resume,
while any other change to the tables requires a new dry run.
"""

from __future__ import annotations

import json
import logging
import uuid
from hashlib import sha256
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from shelflife.errors import DryRunRequired, InputError
from shelflife.functions.logic import translate
from shelflife.operators.frames import materialize_locally, collect_scalar
from shelflife.operators.links import ROW_KEY
from shelflife.operators.scans import OrderedScan
from shelflife.plans.batch_log import BatchLog
from shelflife.plans.execution import PLANNED_TABLES, summarize_plan, build_plan_ledger
from shelflife.plans.range_purge import default_wave_count
from shelflife.plans.removal import remove
from shelflife.plans.row_archive import RowArchive
from shelflife.plans.safeguards import safeguards
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.cascades import INACTIVE_ACCOUNT
from shelflife.session import materialize, scratch_scope
from shelflife.sources.cutoff_report import read_cutoff
from shelflife.sources.schemas import group_by_physical_table
from shelflife.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

APPROVED_PLAN = "approved_plan"
BATCH_LOG = "approved_batch_log"
_LOG_SCHEMA = """batch_number bigint, table_name string, batch_size int, batch_start_id bigint,
    batch_end_id bigint, records_deleted bigint, rows_left bigint"""
_INPUT_TABLES = ("sm_usage", *group_by_physical_table(PLANNED_TABLES))


class _PlanParameters:
    """The cutoffs, limits and exported files that determine which rows a plan deletes, and how."""

    def __init__(self, warehouse: Warehouse, report_path: str, policy: Policy) -> None:
        spark, export = warehouse.spark, warehouse.export
        self.cutoff = read_cutoff(spark, report_path, "reading", policy.reading_horizon)
        export.require(*_INPUT_TABLES)
        horizons = policy.reading_horizon, policy.account_horizon
        limits = policy.max_deletion_percent, sorted(policy.batch_sizes.items())
        self._fixed = self.cutoff, export.stamp(_INPUT_TABLES), horizons, limits

    def seal(self, run_id: str, txn: Transaction) -> str:
        """Return the approval token (a step name) for a run and the table state after ``txn``."""
        state = json.dumps([self._fixed, *map(txn.folders, _INPUT_TABLES)], default=str)
        return f"{run_id}/approved/{sha256(state.encode()).hexdigest()[:32]}"


def save_dry_run(
    warehouse: Warehouse, report_path: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Make the dry run and store it, with every id that it counts, for ``execute-plan``.

    It replaces the plan saved before. Batch sizes are the policy's, or else the dry run's own.
    """
    return _save_plan(
        warehouse, _PlanParameters(warehouse, report_path, policy), policy
    )


def _save_plan(
    warehouse: Warehouse, params: _PlanParameters, policy: Policy
) -> DataFrame:
    run_id = f"approved_{uuid.uuid4().hex[:12]}"
    with scratch_scope(), warehouse.change() as txn:
        ledger_df = materialize(build_plan_ledger(warehouse, params.cutoff, policy))
        summary_df = materialize_locally(summarize_plan(warehouse, ledger_df, policy))
        table_plans = {
            table_plan.table_name: table_plan for table_plan in summary_df.collect()
        }
        batch_sizes, first_batches, next_batch = {}, {}, 1
        for name in PLANNED_TABLES:
            batch_sizes[name] = policy.batch_sizes.get(
                name, table_plans[name].batch_size
            )
            first_batches[name] = next_batch
            next_batch += ceil(table_plans[name].rows_to_delete / batch_sizes[name])
        batch_columns = {
            "batch_size": translate("table_name", batch_sizes),
            "first_batch": translate("table_name", first_batches).cast("bigint"),
        }
        batched_df = (
            OrderedScan.over(ledger_df, "row_id", ["table_name"])
            .with_running_total("rank", lit(1))
            .rows.withColumns(batch_columns)
            .withColumn("batch_number", expr("first_batch + (rank - 1) div batch_size"))
            .select(*ledger_df.columns, "batch_number", "rank")
        )
        txn.replace(run_id, batched_df)
        txn.finish(params.seal(run_id, txn))
        return txn.replace(
            APPROVED_PLAN, summary_df.withColumns({**batch_columns, "run": lit(run_id)})
        )


def _load_approved_plan(
    warehouse: Warehouse, params: _PlanParameters
) -> list[Row] | None:
    """Return the saved plan, one row per table, if it matches ``params`` and the warehouse state."""
    if not warehouse.has(APPROVED_PLAN):
        return None
    plan = warehouse.table(APPROVED_PLAN).collect()
    with warehouse.change(confirm=False) as read_only_txn:
        return (
            plan if warehouse.is_done(params.seal(plan[0].run, read_only_txn)) else None
        )


def _split_batches_into_waves(
    table_plan: Row, waves: int | None
) -> list[tuple[int, int]]:
    """Return the first and last batch number of each wave in which a table is committed."""
    num_batches = ceil(table_plan.rows_to_delete / table_plan.batch_size)
    num_waves = min(
        num_batches, max(1, waves or default_wave_count(table_plan.rows_to_delete))
    )
    starts = [
        table_plan.first_batch + num_batches * wave // num_waves
        for wave in range(num_waves)
    ]
    ends = [*starts[1:], table_plan.first_batch + num_batches]
    return [(start, end - 1) for start, end in zip(starts, ends)]


def _summarize_batches(batched_df: DataFrame, plan: list[Row]) -> DataFrame:
    def get_plan_value(field: str) -> Column:
        return translate(
            "table_name",
            {table_plan.table_name: table_plan[field] for table_plan in plan},
        )

    return batched_df.groupBy("batch_number", "table_name").agg(
        get_plan_value("batch_size").alias("batch_size"),
        F.min("row_id").alias("batch_start_id"),
        F.max("row_id").alias("batch_end_id"),
        count("*").alias("records_deleted"),
        (get_plan_value("total_rows") - F.max("rank")).alias("rows_left"),
    )


def _read_batch_log(warehouse: Warehouse, run_id: str) -> DataFrame:
    log_df = warehouse.table_or_empty(BATCH_LOG, f"{_LOG_SCHEMA}, run string")
    return log_df.filter(col("run") == run_id).to(StructType.fromDDL(_LOG_SCHEMA))


def _archive_accounts(
    warehouse: Warehouse, run_id: str, last_completed_batch: int
) -> None:
    """Archive a plan's accounts in full, once per run, before any of their rows are deleted."""
    step = f"{run_id}/archived"
    account_rows_df = warehouse.table(run_id).dropna(subset="contact_id")
    if warehouse.is_done(step):
        return
    if not account_rows_df.filter(
        col("batch_number") <= last_completed_batch
    ).isEmpty():
        raise InputError(
            "too late for --archive: the plan has removed rows of its accounts"
        )
    with warehouse.change() as txn:
        RowArchive(warehouse).keep(txn, account_rows_df, INACTIVE_ACCOUNT)
        txn.finish(step)


def execute_plan(
    warehouse: Warehouse,
    report_path: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    backup_folder: str | None = None,
    waves: int | None = None,
    archive: bool = False,
    confirm: bool = False,
) -> DataFrame:
    """Delete the rows in the saved dry run, child tables first, and return the batch log.

    Every start or restart requires a dry run of the same tables and cutoffs, and an existing,
    intact backup that contains every row still to be deleted. A plan that exceeds the deletion
    limit deletes nothing. Each table is committed together with its log entries (large tables in
    several ``waves``), so a restart never logs a batch twice. With ``archive``, the accounts are
    first archived in full for ``restore-contacts``.
    """
    params = _PlanParameters(warehouse, report_path, policy)
    plan = _load_approved_plan(warehouse, params)
    if plan is None and policy.require_dry_run:
        raise DryRunRequired(
            "no dry run of these tables and cutoffs is saved; see save-dry-run"
        )
    plan = plan or _save_plan(warehouse, params, policy).collect()
    run_id = plan[0].run
    batch_number = col("batch_number")
    if not plan[0].may_execute:
        logger.warning(
            "the saved plan exceeds the deletion limit, so nothing is removed"
        )
        return _read_batch_log(warehouse, run_id)
    if not confirm:
        return _summarize_batches(warehouse.table(run_id), plan)

    last_completed_batch = (
        collect_scalar(_read_batch_log(warehouse, run_id), F.max(batch_number)) or 0
    )
    steps = sorted(
        (*wave, table_plan.table_name)
        for table_plan in plan
        for wave in _split_batches_into_waves(table_plan, waves)
    )
    pending_df = warehouse.table(run_id).filter(batch_number > last_completed_batch)
    with (
        safeguards(warehouse, policy, backup_folder, take=False),
        warehouse.admitted(pending_df, PLANNED_TABLES),
        scratch_scope(),
    ):
        if archive:
            _archive_accounts(warehouse, run_id, last_completed_batch)
        batches_df = materialize(
            _summarize_batches(pending_df, plan).withColumn("run", lit(run_id))
        )
        batch_log = BatchLog(warehouse, PLANNED_TABLES, BATCH_LOG)
        for first_batch, last_batch, name in (
            step for step in steps if step[1] > last_completed_batch
        ):
            in_step = batch_number.between(first_batch, last_batch)
            to_delete_df = pending_df.filter(in_step)
            with warehouse.change() as txn:
                if not warehouse.is_done(params.seal(run_id, txn)):
                    raise DryRunRequired(
                        "another job has changed the tables since the dry run"
                    )
                remove(
                    txn,
                    run_id,
                    to_delete_df,
                    [name],
                    {name: PLANNED_TABLES.index(name) + 1},
                )
                batch_log.append(txn, batches_df.filter(in_step))
                txn.finish(params.seal(run_id, txn))
    return _read_batch_log(warehouse, run_id)
