"""Undo any purge by restoring the rows listed in the audit trail from the pre-purge backup.

No command deletes a row that is missing from its backup, so no archive is needed. Unlike a full
backup restore, an undo preserves later changes by other jobs. A cascade's ledger records the owner
of each row, so a cascade run can also be undone for individual contacts or invoices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    element_at,
    expr,
    lit,
    max_by,
    split,
    struct,
    when,
)

from shelflife.errors import InputError, VerificationError
from shelflife.functions.measures import row_hash
from shelflife.operators.frames import (
    create_local_df,
    materialize_locally,
    collect_scalar,
    union_all,
)
from shelflife.operators.joins import flag_matches, lookup_join, matched
from shelflife.operators.links import (
    PARENT_KEY,
    ROW_KEY,
    ForeignKey,
    rename_to_parent_key,
    collect_references,
)
from shelflife.plans.backup import intact_backup
from shelflife.plans.copy_table import COPY_DROPPABLE
from shelflife.plans.removal import AUDIT_TRAIL, add_to_trail, purge_log, row_trail
from shelflife.plans.row_archive import compare_with_live_rows, insert_rows
from shelflife.plans.safeguards import backup_acceptance_step
from shelflife.policy import DEFAULT_POLICY, Policy
from shelflife.rules.accounts import moved_out_before
from shelflife.rules.cascades import ALL_REFERENCES
from shelflife.rules.copy_table import COPY_TABLE, MAIN_TABLE
from shelflife.rules.invoices import LINES_TABLE
from shelflife.session import parallel_map, materialize, scratch_scope, run_concurrently
from shelflife.sources.schemas import LINE_ARCHIVE, group_by_physical_table
from shelflife.sources.tables import TableOverlay, with_row_identifiers
from shelflife.sources.text_dump import TextDump
from shelflife.sources.warehouse import Warehouse

_UNITS_TABLE = "community_logical_unit"
_PARENT_LINKS = (
    *ALL_REFERENCES,
    ForeignKey((_UNITS_TABLE,), "logical_unit_parent_id", _UNITS_TABLE),
)


def undo_run(
    warehouse: Warehouse,
    run: str,
    backup_folder: str,
    *,
    contact_ids: Sequence[int] | None = None,
    invoice_ids: Sequence[int] | None = None,
    confirm: bool = False,
) -> DataFrame:
    """Restore the rows deleted by one run from its backup; return counts by table and outcome.

    ``run`` is a name in the purge log, or a shared prefix ending before an underscore. A row is
    ``restored`` unless it is ``already_back``, was ``removed_again`` by another run, or is an
    invoice line that only ``moved`` to the archive. All tables are committed atomically, so the
    undo can be interrupted or rerun. Nothing is restored if the backup is corrupt, lacks a row or
    comes from different data, if an id has been reused, or if a later run has deleted a parent.

    With ``contact_ids`` or ``invoice_ids``, only those and their dependent rows are restored.
    """
    if contact_ids is not None and invoice_ids is not None:
        raise InputError("name contacts or invoices, not both")
    owner, owner_ids = (
        ("invoice", invoice_ids) if contact_ids is None else ("contact", contact_ids)
    )
    owners_df = (
        None
        if owner_ids is None
        else create_local_df(warehouse.spark, zip(owner_ids), f"{owner}_id bigint")
    )
    return undo_run_for_owners(
        warehouse, run, backup_folder, owners_df, confirm=confirm
    )


def undo_for_residents(
    warehouse: Warehouse,
    run: str,
    backup_folder: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    confirm: bool = False,
) -> DataFrame:
    """Undo a run for each contact with a tenancy not known to have ended before the cutoff.

    Only some purges delete tenancies, so both the live table and the backup are checked.
    """
    sources = (warehouse, TextDump(warehouse.spark, backup_folder))
    tenancies_df = union_all(
        source.table("tenant") for source in sources if source.has("tenant")
    )
    residents_df = tenancies_df.filter(
        ~moved_out_before(policy.account_horizon)
    ).select("contact_id")
    return undo_run_for_owners(
        warehouse, run, backup_folder, residents_df, confirm=confirm
    )


def undo_run_for_owners(
    warehouse: Warehouse,
    run: str,
    backup_folder: str,
    owners_df: DataFrame | None,
    *,
    confirm: bool = False,
) -> DataFrame:
    """Like :func:`undo_run`, for the owners in ``owners_df``, or for all if it is ``None``.

    The DataFrame has one column, ``contact_id`` or ``invoice_id``. Duplicate ids count once; nulls
    and ids that the run did not delete are ignored.
    """
    run_names, requested_keys_df = _resolve_run_names(warehouse, run), None
    if owners_df is not None:
        (owner_id_col,) = owners_df.columns
        requested_keys_df = matched(
            read_ledger_with_owners(warehouse, run, owner_id_col), owners_df
        ).select(*ROW_KEY)
    with scratch_scope():
        dump, outcomes_df = run_concurrently(
            warehouse.spark,
            partial(intact_backup, warehouse.spark, backup_folder),
            lambda: materialize(
                _get_row_outcomes(
                    warehouse, col("run").isin(run_names), requested_keys_df
                )
            ),
        )
        run_outcomes_df = outcomes_df.dropna(subset="outcome")
        counts_df = materialize_locally(
            run_outcomes_df.groupBy("table_name", "outcome").agg(
                count("*").alias("row_count")
            )
        )
        if table_names := [
            row.table_name for row in counts_df.collect() if row.outcome == "restored"
        ]:
            _restore_rows(
                warehouse, f"undone_{run}", dump, outcomes_df, table_names, confirm
            )
    return counts_df


def _resolve_run_names(warehouse: Warehouse, run: str) -> list[str]:
    """Return the run names in the purge log that match ``run``, one per phase and cutoff."""
    matches_run = (col("run") == run) | col("run").startswith(f"{run}_")
    run_names = collect_scalar(
        purge_log(warehouse).filter(matches_run), collect_set("run")
    )
    if not run_names:
        raise InputError(f"the purge log has no run {run}")
    return run_names


def read_ledger_with_owners(
    warehouse: Warehouse, run: str, owner_id_col: str
) -> DataFrame:
    """Return the keys of the rows selected by a logged cascade, each with its owner's id."""
    run_names = _resolve_run_names(warehouse, run)
    columns = [*ROW_KEY, owner_id_col]
    # A phase is logged under its ledger's name plus a one-word suffix.
    candidate_names = {*run_names, *(name.rpartition("_")[0] for name in run_names)}
    candidate_dfs = (
        warehouse.table(name) for name in sorted(candidate_names) if warehouse.has(name)
    )
    ledgers = [
        df.select(*columns) for df in candidate_dfs if set(columns) <= set(df.columns)
    ]
    if not ledgers:
        raise InputError(
            f"{run} did not choose its rows by {owner_id_col}; undo it as a whole"
        )
    return union_all(ledgers)


def _read_ordered_audit_trail(warehouse: Warehouse) -> DataFrame:
    """Return the audit trail with each write's ``position``; unlike a timestamp, it is monotonic."""
    if not warehouse.has(AUDIT_TRAIL):
        return row_trail(warehouse).withColumn("position", lit(0))
    write_dirs = [path.rpartition("/")[2] for path in warehouse.paths(AUDIT_TRAIL)]
    write_dir = element_at(split("_metadata.file_path", "/"), -2)
    return row_trail(warehouse).withColumn(
        "position", array_position(lit(write_dirs), write_dir)
    )


def _get_row_outcomes(
    warehouse: Warehouse, matches_run: Column, requested_keys_df: DataFrame | None
) -> DataFrame:
    """Return each row deleted or restored since a run began, skipping older audit trail entries.

    ``outcome`` is set for the rows the run deleted, limited to ``requested_keys_df`` if given.
    ``gone_by`` is set for rows last deleted by another run, and names that run.
    """
    trail_df = _read_ordered_audit_trail(warehouse)
    is_deleted_by_run = matches_run & ~col("restored")
    since_run_start = col("position") >= lit(
        collect_scalar(trail_df.filter(is_deleted_by_run), F.min("position"))
    )
    latest_aggs = (max_by(name, "position").alias(name) for name in ("run", "restored"))
    latest_df = (
        trail_df.filter(since_run_start)
        .groupBy(*ROW_KEY)
        .agg(*latest_aggs, bool_or(is_deleted_by_run).alias("own"))
    )
    if requested_keys_df is not None:
        latest_df = flag_matches(latest_df, requested_keys_df, "wanted").withColumn(
            "own", expr("own AND wanted")
        )
    is_moved = lit(False)
    if warehouse.has(LINE_ARCHIVE):
        expired_df = trail_df.filter(
            since_run_start & (col("table_name") == LINE_ARCHIVE)
        )
        archived_df = union_all([warehouse.row_ids([LINE_ARCHIVE]), expired_df])
        line_keys_df = archived_df.select(
            "row_id", lit(LINES_TABLE).alias("table_name")
        )
        latest_df = flag_matches(latest_df, line_keys_df, "moved")
        is_moved = col("moved")
    outcome = (
        when(col("restored"), "already_back")
        .when(~matches_run, "removed_again")
        .when(is_moved, "moved")
        .otherwise("restored")
    )
    return latest_df.select(
        *ROW_KEY,
        when(col("own"), outcome).alias("outcome"),
        when(~matches_run & ~col("restored"), col("run")).alias("gone_by"),
    )


def _restore_rows(
    warehouse: Warehouse,
    run: str,
    dump: TextDump,
    outcomes_df: DataFrame,
    names: Sequence[str],
    confirm: bool,
) -> None:
    spark = warehouse.spark
    physical_tables = group_by_physical_table(names)
    ledger = outcomes_df.filter("outcome = 'restored'")
    read_backup = partial(_read_backup_rows, warehouse, dump, ledger)
    backup_dfs = dict(
        zip(physical_tables, parallel_map(spark, read_backup, physical_tables.values()))
    )
    run_concurrently(
        spark,
        partial(_require_restorable, dump, ledger, backup_dfs),
        *(
            partial(_require_backup_matches_export, warehouse, dump, *item)
            for item in backup_dfs.items()
        ),
        partial(
            _require_no_new_orphans,
            warehouse,
            outcomes_df.dropna(subset="gone_by"),
            backup_dfs,
        ),
    )
    if confirm:
        missing_dfs = {
            table: df.filter("state = 'missing'") for table, df in backup_dfs.items()
        }
        with warehouse.change() as txn:
            run_concurrently(
                spark,
                partial(add_to_trail, txn, run, ledger, restored=True),
                *(
                    partial(insert_rows, txn, table, df)
                    for table, df in missing_dfs.items()
                ),
            )


def _read_backup_rows(
    warehouse: Warehouse, dump: TextDump, ledger: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Read a ledger's rows for one physical table from the backup in a single scan.

    The backup is filtered to the ledger's id range before the join.
    """
    (physical_table,) = group_by_physical_table(names)
    columns = warehouse.table(physical_table).columns
    if not dump.has(physical_table) or set(columns) - set(
        dump.table(physical_table).columns
    ):
        raise VerificationError(
            f"the backup in {dump.folder} lacks {physical_table} or some of its columns"
        )
    ledger = ledger.filter(col("table_name").isin(*names))
    in_id_range = col("row_id").between(
        *ledger.agg(F.min("row_id"), F.max("row_id")).first()
    )
    backup_df = (
        dump.labelled(*names)
        .filter(in_id_range)
        .select(*ROW_KEY, struct(*columns).alias("row"))
    )
    return compare_with_live_rows(
        warehouse,
        materialize(backup_df.join(ledger, ROW_KEY, "left_semi")),
        physical_table,
    )


def _require_restorable(
    dump: TextDump, ledger: DataFrame, saved: Mapping[str, DataFrame]
) -> None:
    states_df = union_all(df.select(*ROW_KEY, "state") for df in saved.values())
    error_reason = when(
        col("state").isNull(), f"is not in the backup in {dump.folder}"
    ).when(col("state") == "taken", "is now another row")
    invalid_df = ledger.join(states_df, ROW_KEY, "left").filter(
        error_reason.isNotNull()
    )
    if example := collect_scalar(
        invalid_df, F.min(concat_ws(" ", "table_name", "row_id", error_reason))
    ):
        raise VerificationError(example)


def _get_export_table_names(warehouse: Warehouse, home: str) -> tuple[str, ...]:
    """Return a physical table's source tables in the export. All have the first one's columns."""
    if home == MAIN_TABLE and warehouse.is_done(COPY_DROPPABLE):
        return COPY_TABLE, MAIN_TABLE
    return (LINES_TABLE if home == LINE_ARCHIVE else home,)


def _require_backup_matches_export(
    warehouse: Warehouse, dump: TextDump, home: str, saved: DataFrame
) -> None:
    """Raise if the backed-up rows differ from the exported rows.

    An intact backup of another export can contain the same ids with different values. No job
    updates rows, so each backed-up row must match the export. Once the export's copy of the table
    has been removed, only a backup that a purge of that table relied on is trusted.
    """
    export = warehouse.export
    source_tables = _get_export_table_names(warehouse, home)
    if not all(map(export.has, source_tables)):
        if not warehouse.is_done(backup_acceptance_step(dump, home)):
            raise VerificationError(
                f"no purge of {home} relied on the backup in {dump.folder}, and the export no"
                " longer has the rows to check it against"
            )
        return
    content_hash = row_hash(export.table(source_tables[0]).schema).alias("content")
    export_df = union_all(
        with_row_identifiers(export.table(name), home) for name in source_tables
    )
    in_id_range = col("row_id").between(
        *saved.agg(F.min("row_id"), F.max("row_id")).first()
    )
    export_hashes_df = (
        export_df.filter(in_id_range)
        .join(saved, ROW_KEY, "left_semi")
        .select(*ROW_KEY, content_hash)
    )
    backup_hashes_df = saved.select(*ROW_KEY, "row.*").select(*ROW_KEY, content_hash)
    mismatched_df = backup_hashes_df.join(
        export_hashes_df, export_hashes_df.columns, "left_anti"
    )
    if example := collect_scalar(
        mismatched_df, F.min(concat_ws(" ", "table_name", "row_id"))
    ):
        raise VerificationError(
            f"{example} in the backup in {dump.folder} is not the exported row"
        )


def _require_no_new_orphans(
    warehouse: Warehouse, gone: DataFrame, saved: Mapping[str, DataFrame]
) -> None:
    """Raise if the restore would create orphans. Rows orphaned before the purge are allowed."""
    restored_tables = TableOverlay(
        warehouse, {table: df.select("row.*") for table, df in saved.items()}
    )
    links = [
        replace(link, children=children)
        for link in _PARENT_LINKS
        if (children := tuple(child for child in link.children if child in saved))
    ]
    if not links:
        return
    orphans_df = lookup_join(
        collect_references(restored_tables, links),
        rename_to_parent_key(gone),
        PARENT_KEY,
        "inner",
    )
    orphan_details = struct(
        "gone_by", "table_name", "row_id", "parent_table", "parent_id"
    )
    if orphan := collect_scalar(orphans_df, F.min(orphan_details)):
        raise VerificationError(
            f"{orphan.table_name} {orphan.row_id} would come back without {orphan.parent_table}"
            f" {orphan.parent_id}; undo {orphan.gone_by} first"
        )
