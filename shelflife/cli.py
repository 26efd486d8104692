"""Retention jobs and reports for the billing export.

Each command wraps a library function, whose docstring and parameters define the help and options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelflife.catalog import SIMULATIONS, REPORTS
from shelflife.errors import DryRunRequired, InputError, RetentionError
from shelflife.operators.frames import create_local_df
from shelflife.plans import (
    approved_plan,
    audit,
    backup,
    contacts,
    copy_table,
    cutoffs,
    execution,
    invoices,
    line_archive,
    loading,
    range_purge,
    readings,
    removal,
    row_archive,
    side_tables,
    source_database,
    staging,
    storage,
    undo,
    units,
)
from shelflife.plans.approval import compute_approval_code
from shelflife.plans.safeguards import safeguards
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.reports.purge_review import PURGES
from shelflife.session import build_session
from shelflife.sources import files
from shelflife.sources.jdbc import JdbcSource
from shelflife.sources.live_deletes import LiveDatabase
from shelflife.sources.tables import Export
from shelflife.sources.warehouse import Warehouse, is_warehouse
from shelflife.streaming import aggregates, backlog, purge_logs

MONITORS = {
    "deletion-rate": lambda _: purge_logs.DELETION_RATE,
    "purge-progress": lambda _: purge_logs.purge_progress(),
    "reading-cutoffs": lambda _: aggregates.READING_CUTOFFS,
    "account-activity": aggregates.account_activity,
    "unbilled-backlog": backlog.unbilled_backlog,
}


def stream(
    warehouse: Warehouse, policy: Policy, monitor: str, every: str | None = None
) -> DataFrame:
    """Update a stored metric from incoming files, until caught up or on a trigger interval."""
    job = MONITORS[monitor](policy)
    job.start(warehouse, every=every).awaitTermination()
    return job.read(warehouse)


def rehearse(spark: SparkSession, folder: str, rehearsal: str) -> DataFrame:
    """Run a job end to end against a temporary warehouse, using the default policy."""
    return SIMULATIONS[rehearsal](spark, folder)


def superseded(warehouse: Warehouse) -> DataFrame:
    """List superseded version folders, which retain purged rows until an operator deletes them."""
    return create_local_df(
        warehouse.spark, zip(warehouse.superseded()), "folder string"
    )


# These commands are subject to the deletion limit and require a backup. Commands that take the
# backup folder as a parameter enforce the safeguards themselves.
GUARDED_COMMANDS = {
    "purge-readings": range_purge.purge_by_range,
    "resume-readings": range_purge.resume_purge,
    "purge-readings-by-id": readings.purge_by_id_link,
    "monthly-cleanup": readings.monthly_cleanup,
    "archive-readings": readings.archive_and_purge,
    "purge-inactive-accounts": contacts.purge_inactive_accounts,
    "resume-accounts": contacts.resume_account_purge,
    "purge-stale-accounts": contacts.purge_staged_accounts,
    "purge-communities": contacts.purge_closed_communities,
    "purge-tenant-contacts": contacts.purge_tenant_contacts,
    "purge-contacts-by-level": contacts.purge_contacts_by_level,
    "purge-units": units.purge_community_units,
    "purge-orphans": side_tables.purge_orphans,
    "purge-attachments": side_tables.purge_email_attachments,
    "purge-side-tables": side_tables.purge_side_tables,
    "purge-invoice-lines": invoices.purge_lines_with_holds,
    "purge-lines-by-due-date": invoices.purge_lines_by_due_date,
    "purge-invoices": invoices.purge_expired_invoices,
    "tier-invoice-lines": line_archive.tier_lines,
    "roll-archive": line_archive.roll_archive,
    "apply-deletes": source_database.apply_deletes,
    "apply-run": source_database.apply_run,
}
# These commands need the approval code from their preview. execute-plan uses a saved dry run.
APPROVAL_REQUIRED_COMMANDS = {*GUARDED_COMMANDS, "execute", "full"}
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    "identify": cutoffs.identify_cutoffs,
    "dry-run": execution.dry_run,
    "save-dry-run": approved_plan.save_dry_run,
    "execute-plan": approved_plan.execute_plan,
    "execute": execution.guarded_execute,
    "full": execution.full_cleanup,
    "progress": REPORTS["deletion_progress_report"],
    "size": REPORTS["table_size_report"],
    "save-cutoffs": cutoffs.save_cutoffs,
    "review-cutoffs": cutoffs.review_cutoffs,
    "update-cutoffs": cutoffs.update_cutoff_schedule,
    "stage-readings": staging.stage_old_readings,
    "stage-accounts": staging.stage_stale_accounts,
    "stage-communities": staging.stage_closed_communities,
    **GUARDED_COMMANDS,
    "restore-readings": readings.restore_from_archive,
    "restore-contacts": row_archive.restore_contacts,
    "restore-residents": row_archive.restore_current_residents,
    "restore-invoices": row_archive.restore_invoices,
    "undo-run": undo.undo_run,
    "undo-for-residents": undo.undo_for_residents,
    "migrate-copy": copy_table.migrate_copy_rows,
    "load-text-dates": loading.load_text_dates,
    "backup": backup.back_up,
    "restore-backup": backup.restore_backup,
    "purge-log": removal.purge_log,
    "row-trail": removal.row_trail,
    "audit": audit.audit_purges,
    "audit-findings": audit.audit_findings,
    "audit-trial": audit.audit_trial,
    "reclaim-storage": storage.reclaim_storage,
    "superseded": superseded,
    "extract": source_database.extract,
    "stream": stream,
    "rehearse": rehearse,
    **{name.replace("_", "-"): report for name, report in REPORTS.items()},
}

# Maps parameter names to CLI options. Unlisted parameters keep their defaults.
OPTIONS = {
    "confirm": (
        "--confirm",
        {"action": "store_true", "help": "write; otherwise only preview"},
    ),
    "archive": (
        "--archive",
        {"action": "store_true", "help": "keep whole rows for an undo"},
    ),
    "report_path": ("--report", {"help": "the cutoff report"}),
    "backup_folder": ("--backup", {"help": "the folder of the backup"}),
    "export_folder": ("--to", {"help": "a new folder for the export"}),
    "target": (
        "--target",
        {"choices": list(execution.PHASES_BY_TARGET), "help": "default: all"},
    ),
    "only": ("--table", {"help": "purge just this table"}),
    "names": ("--tables", {"nargs": "+", "help": "the tables to work on"}),
    "width": ("--batch-size", {"type": int, "help": "ids per logged range"}),
    "up_to": ("--up-to", {"type": int, "help": "stop at this id"}),
    "waves": ("--waves", {"type": int, "help": "publish in this many steps"}),
    "stop_after": ("--stop-after", {"type": int, "help": "stop after this many waves"}),
    "purges": (
        "--purges",
        {"choices": list(PURGES), "nargs": "+", "help": "default: all"},
    ),
    "run_date": ("--run-date", {"type": date.fromisoformat, "help": "as YYYY-MM-DD"}),
    "periods": (
        "--years",
        {"type": int, "nargs": "+", "help": "retention periods to compare"},
    ),
    "top": ("--top", {"type": int, "help": "how many rows to list"}),
    "root": ("--root", {"help": "the table to start from"}),
    "max_depth": ("--max-depth", {"type": int, "help": "how many levels to follow"}),
    "contact_ids": (
        "--contact-ids",
        {"type": int, "nargs": "+", "help": "just these contacts"},
    ),
    "invoice_ids": (
        "--invoice-ids",
        {"type": int, "nargs": "+", "help": "just these invoices"},
    ),
    "rows_per_range": ("--rows-per-range", {"type": int, "help": "rows per statement"}),
    "connections": ("--connections", {"type": int, "help": "connections open at once"}),
    "run": ("--run", {"help": "a run in the purge log, up to its timestamp"}),
    "monitor": ("--monitor", {"choices": list(MONITORS)}),
    "every": ("--every", {"help": "keep running at an interval such as '1 minute'"}),
    "rehearsal": ("--job", {"choices": list(SIMULATIONS)}),
}
# These options do not affect which rows are deleted, so they may differ from the preview.
_APPROVAL_EXEMPT_OPTIONS = {
    "confirm",
    "archive",
    "report_path",
    "backup_folder",
    "waves",
}
_RETENTION_PERIOD_OPTIONS = (
    "reading_years",
    "account_years",
    "community_years",
    "invoice_years",
    "invoice_live_years",
    "invoice_archive_years",
)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    if parameters.keys() & {"folder", "tables", "warehouse"}:
        parser.add_argument("--export", help="the folder of the read-only export")
        parser.add_argument(
            "--warehouse",
            required="warehouse" in parameters,
            help="the folder of the working copy",
        )
    if "policy" in parameters:
        policy_group = parser.add_argument_group(
            "policy", "Single settings override the file."
        )
        policy_group.add_argument("--policy", help="a TOML file of retention settings")
        policy_group.add_argument(
            "--as-of", type=datetime.fromisoformat, help="the time of the export"
        )
        for period in _RETENTION_PERIOD_OPTIONS:
            policy_group.add_argument(
                f"--{period.replace('_', '-')}", type=int, metavar="N"
            )
    if function in GUARDED_COMMANDS.values():
        parser.add_argument(
            "--backup", help="a verified backup, or a new folder to take one in"
        )
    if "source" in parameters:
        parser.add_argument(
            "--jdbc-url", required=True, help="log in by DB_USER and DB_PASSWORD"
        )
    if "database" in parameters:
        parser.add_argument(
            "--database", required=True, help="a LiveDatabase, as module:name"
        )
    for name, parameter in parameters.items():
        if name in OPTIONS:
            flag, settings = OPTIONS[name]
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                dest=name,
                required=required,
                default=argparse.SUPPRESS,
                **settings,
            )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="shelflife", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, function)
        if name in APPROVAL_REQUIRED_COMMANDS:
            subparser.add_argument(
                "--approval", metavar="CODE", help="as the preview showed it"
            )
    return parser


def _build_policy(options: argparse.Namespace) -> Policy:
    policy = Policy.from_toml(options.policy) if options.policy else DEFAULT_POLICY
    overrides = {
        name: getattr(options, name) for name in ("as_of", *_RETENTION_PERIOD_OPTIONS)
    }
    return replace(
        policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _open_tables(
    spark: SparkSession, options: argparse.Namespace
) -> Export | Warehouse:
    if options.warehouse:
        return Warehouse(spark, options.warehouse, options.export)
    if options.export:
        return Export(spark, options.export)
    raise InputError("give --export or --warehouse")


def _folder(spark: SparkSession, options: argparse.Namespace) -> str:
    """Return the warehouse folder, or the export folder if nothing has been published yet."""
    folder = _open_tables(spark, options).folder
    return folder if is_warehouse(spark, folder) else options.export


def _source(spark: SparkSession, options: argparse.Namespace) -> JdbcSource:
    env_vars = {"user": "DB_USER", "password": "DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return JdbcSource(spark, options.jdbc_url, credentials)


def _open_database(options: argparse.Namespace) -> LiveDatabase:
    database = pkgutil.resolve_name(options.database)
    if not isinstance(database, LiveDatabase):
        raise InputError(f"{options.database} is not a LiveDatabase")
    return database


# Factories for arguments that are built from the session and a combination of CLI options.
ARGUMENT_FACTORIES = {
    "spark": lambda spark, _: spark,
    "folder": _folder,
    "tables": _open_tables,
    "warehouse": _open_tables,
    "policy": lambda _, options: _build_policy(options),
    "source": _source,
    "database": lambda _, options: _open_database(options),
}


def _compute_approval_code(
    spark: SparkSession, options: argparse.Namespace
) -> str | None:
    """Return the command's approval code for the current table state, or None if not required."""
    if (
        options.command not in APPROVAL_REQUIRED_COMMANDS
        or not (policy := _build_policy(options)).require_dry_run
    ):
        return None
    approval_keys = {"command", "database", *OPTIONS} - _APPROVAL_EXEMPT_OPTIONS
    job_options = {
        name: value for name, value in vars(options).items() if name in approval_keys
    }
    return compute_approval_code(
        _open_tables(spark, options),
        policy,
        job_options,
        vars(options).get("report_path"),
    )


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected command, passing the arguments that its signature declares."""
    if options.output and files.exists(spark, options.output):
        raise InputError(f"{options.output} exists already")
    if (
        "confirm" in options
        and (approval_code := _compute_approval_code(spark, options))
        and approval_code != options.approval
    ):
        raise DryRunRequired(
            "the policy requires a preview with the same tables, cutoffs and options; run the"
            " command without --confirm, and pass the code that it shows as --approval"
        )
    function = COMMANDS[options.command]
    injected_names = (
        inspect.signature(function).parameters.keys() & ARGUMENT_FACTORIES.keys()
    )
    injected_kwargs = {
        name: ARGUMENT_FACTORIES[name](spark, options) for name in injected_names
    }
    cli_kwargs = {
        name: value for name, value in vars(options).items() if name in OPTIONS
    }
    if options.command not in GUARDED_COMMANDS:
        return function(**injected_kwargs, **cli_kwargs)
    with safeguards(
        injected_kwargs["warehouse"], injected_kwargs["policy"], options.backup
    ):
        return function(**injected_kwargs, **cli_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on a ``RetentionError``."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelflife").setLevel(logging.INFO)
    spark = build_session(f"shelflife {options.command}")
    try:
        approval_code = (
            None if "confirm" in options else _compute_approval_code(spark, options)
        )
        result_df = run(spark, options)
    except RetentionError as error:
        print(f"shelflife: {error}", file=sys.stderr)
        return 1
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.orderBy(*result_df.columns).show(options.show, truncate=False)
    supports_preview = (
        "confirm" in inspect.signature(COMMANDS[options.command]).parameters
    )
    if supports_preview and "confirm" not in options:
        flags = (
            f"--confirm --approval {approval_code}" if approval_code else "--confirm"
        )
        print(f"This was a preview and no table has changed. Add {flags} to go ahead.")
    return 0
