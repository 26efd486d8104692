"""Mandatory pre-purge backups, verified by a test restore and integrity-checked before each use."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    octet_length,
    struct,
)

from shelflife.errors import BackupRequired, InputError, VerificationError
from shelflife.functions.logic import translate
from shelflife.functions.measures import row_hash, total
from shelflife.operators.frames import (
    materialize_locally,
    collect_scalar,
    aggregate_to_rows,
    union_all,
)
from shelflife.operators.links import ROW_KEY
from shelflife.session import parallel_map, materialize
from shelflife.sources.schemas import group_by_physical_table, key_columns
from shelflife.sources.tables import Export, TableOverlay, Tables
from shelflife.sources.text_dump import TextDump

PURGED_TABLES = (
    "reading",
    "contact",
    "tenant",
    "side_record",
    "invoice_detail",
    "sm_bill",
)


def back_up(
    tables: Tables, backup_folder: str, names: Sequence[str] = PURGED_TABLES
) -> DataFrame:
    """Dump tables as text, restore them to verify every value, and return per-column statistics.

    The backup is marked complete only if no row is missing and no value has changed. Each table is
    read once, and its checksum is computed while the dump is written.
    """
    observations = {name: Observation() for name in names}

    def observe_checksum(name: str) -> DataFrame:
        df = tables.table(name)
        return df.observe(observations[name], _table_checksum(df).alias("fingerprint"))

    observed_tables = TableOverlay(
        tables,
        dict(
            zip(
                observations, parallel_map(tables.spark, observe_checksum, observations)
            )
        ),
    )
    dump = TextDump.create(observed_tables, names, backup_folder)
    return verify_backup(
        tables, dump, {name: observations[name].get["fingerprint"] for name in names}
    )


def verify_backup(
    tables: Tables,
    dump: TextDump,
    source_checksums: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Mark a dump complete if it matches its source tables, or raise ``VerificationError``."""
    file_checksums_df = materialize(dump.checksums())
    report_df = compare_backup(tables, dump, source_checksums)
    expected_count = translate(
        "table_name", {name: entry["rows"] for name, entry in dump.manifest.items()}
    )
    first_mismatch = report_df.filter(
        (col("mismatches") > 0) | (col("row_count") != expected_count)
    ).first()
    if first_mismatch is not None:
        raise VerificationError(
            f"the backup differs from its source: {first_mismatch.asDict()}"
        )
    if not dump.is_complete():
        dump.mark_complete(file_checksums_df)
    return report_df


def compare_backup(
    tables: Tables,
    dump: TextDump,
    source_checksums: Mapping[str, Decimal] | None = None,
) -> DataFrame:
    """Profile each restored column and count the rows in which it differs from the source.

    Joining a backup to its source would shuffle the whole database twice. Table checksums, which
    need no shuffle, are compared instead, and only tables whose checksums differ are joined row by
    row. Callers that have just read the source tables can pass their ``source_checksums``.
    """

    def compare_table(name: str) -> DataFrame:
        source_df = tables.table(name)
        restored_df = dump.table(name)
        profile_df = materialize_locally(_profile_columns(name, restored_df))
        expected_checksum = (
            source_checksums[name]
            if source_checksums
            else collect_scalar(source_df, _table_checksum(source_df))
        )
        if profile_df.first().fingerprint == expected_checksum:
            return profile_df.withColumn("mismatches", lit(0).cast("bigint"))
        mismatches_df = materialize_locally(
            _count_column_mismatches(source_df, restored_df, key_columns(name))
        )
        return profile_df.join(mismatches_df, "column_name").select(
            *profile_df.columns, "mismatches"
        )

    return union_all(parallel_map(tables.spark, compare_table, dump.manifest)).drop(
        "fingerprint"
    )


def require_backup_intact(dump: TextDump) -> None:
    """Raise if any file in a backup has changed since it was verified."""
    first_problem = F.min(concat_ws(" is ", "file", "problem"))
    count, example = dump.damaged_files().agg(F.count("*"), first_problem).first()
    if count:
        raise VerificationError(
            f"{count} files in {dump.folder} are damaged: {example}"
        )


def intact_backup(spark: SparkSession, backup_folder: str) -> TextDump:
    """Open a backup for restoring, checking that it was verified and has not changed since."""
    dump = TextDump(spark, backup_folder)
    if not dump.is_complete():
        raise InputError(f"the backup in {backup_folder} was never verified")
    require_backup_intact(dump)
    return dump


def require_backed_up(
    tables: Tables, ledger_df: DataFrame, dump: TextDump
) -> list[str]:
    """Raise unless the backup contains every row in the ledger with its current values.

    Only ids and hashes are shuffled, and only within the ledger's id range.
    Returns the physical tables in which rows were compared.
    """
    id_bounds = (
        ledger_df.groupBy("table_name").agg(F.min("row_id"), F.max("row_id")).collect()
    )
    bounds_by_table = {name: bounds for name, *bounds in id_bounds}
    physical_tables = group_by_physical_table(bounds_by_table)
    if missing_tables := physical_tables.keys() - dump.manifest.keys():
        raise BackupRequired(
            f"the backup in {dump.folder} lacks {', '.join(sorted(missing_tables))}"
        )

    def check_table(physical_table: str) -> None:
        schema = tables.table(physical_table).schema
        bounds = [
            bound
            for name in physical_tables[physical_table]
            for bound in bounds_by_table[name]
        ]
        if missing_columns := set(schema.names) - set(
            dump.table(physical_table).columns
        ):
            raise VerificationError(
                f"the backup of {physical_table} lacks the columns {sorted(missing_columns)}"
            )
        current_df, backup_df = (
            source.labelled(*physical_tables[physical_table])
            .filter(col("row_id").between(min(bounds), max(bounds)))
            .select(*ROW_KEY, row_hash(schema).alias("content"))
            for source in (tables, dump)
        )
        missing_df = current_df.join(ledger_df, ROW_KEY, "left_semi").join(
            backup_df, backup_df.columns, "left_anti"
        )
        count, example = missing_df.agg(
            F.count("*"), F.min(struct("table_name", "row_id"))
        ).first()
        if count:
            raise VerificationError(
                f"the backup in {dump.folder} lacks {count} rows that are about to go, such as"
                f" {example.table_name} {example.row_id}; take a new one"
            )

    parallel_map(tables.spark, check_table, physical_tables)
    return list(physical_tables)


def restore_backup(
    spark: SparkSession, backup_folder: str, export_folder: str
) -> DataFrame:
    """Restore a verified, intact backup into a new export and return its table sizes."""
    dump = intact_backup(spark, backup_folder)
    export = Export.create(spark, export_folder)

    def restore_table(name: str) -> None:
        dump.table(name).write.parquet(export.path(name), compression="zstd")

    parallel_map(spark, restore_table, dump.manifest)
    export.finish(dump.manifest)
    return export.stored_sizes(dump.manifest)


def _table_checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum: the sum of the row hashes."""
    return total(row_hash(df.schema).cast("decimal(28,0)"))


def _profile_columns(name: str, restored: DataFrame) -> DataFrame:
    checksum = _table_checksum(restored)
    null_bigint = lit(None).cast("bigint")
    return aggregate_to_rows(
        restored,
        (
            {
                "table_name": name,
                "column_name": column,
                "row_count": F.count("*"),
                "null_count": count_if(isnull(column)),
                "text_bytes": (
                    total(octet_length(column)) if dtype == "string" else null_bigint
                ),
                "fingerprint": checksum,
            }
            for column, dtype in restored.dtypes
        ),
    )


def _count_column_mismatches(
    source: DataFrame, restored: DataFrame, join_keys: list[str]
) -> DataFrame:
    row_struct = struct(*source.columns)
    joined_df = restored.select(*join_keys, row_struct.alias("restored")).join(
        source.select(*join_keys, row_struct.alias("source")), join_keys, "full"
    )

    def build_mismatch_record(column: str) -> dict:
        is_equal = col("restored")[column].eqNullSafe(col("source")[column])
        return {"column_name": column, "mismatches": count_if(~is_equal)}

    return aggregate_to_rows(joined_df, map(build_mismatch_record, source.columns))
