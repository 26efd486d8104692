"""The transactional working copy of the billing tables, to which jobs commit their results.

Parquet does not support row deletes, so a purge writes the retained rows to a new folder
(copy-on-write). A small JSON manifest lists each table's current folders and the completed steps.
Changes become visible to readers only when the next manifest is created, so a job that modifies
five tables and a log commits them atomically. Files are never overwritten, and unmodified tables
are read from the export. A purged table is partitioned by its :class:`PartitionLayout`, and later
purges rewrite only the partitions that have rows to delete.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, first, struct, to_json
from pyspark.sql.types import StructType

from shelflife.errors import ConcurrentChange, InputError, VerificationError
from shelflife.operators.frames import create_local_df, collect_scalar
from shelflife.session import create_scratch_folder, run_concurrently
from shelflife.sources import files
from shelflife.sources.layout import PARTITION_COLUMN, PartitionLayout
from shelflife.sources.schemas import SIDE_RECORD
from shelflife.sources.tables import Export, Tables, with_row_identifiers

logger = logging.getLogger(__name__)

_MANIFESTS_FOLDER = "_manifests"

# Takes the tables, a deletion ledger and the table names it may cover. Raises to reject the deletion.
DeletionGuard = Callable[[Tables, DataFrame, Sequence[str]], None]


def _parse_partition_value(folder: str) -> str | None:
    """Return the partition value in a folder path, or ``None`` if the path has none."""
    _, separator, value = folder.rpartition(f"/{PARTITION_COLUMN}=")
    return (
        unquote(value).replace("__HIVE_DEFAULT_PARTITION__", "") if separator else None
    )


class _TableVersion(NamedTuple):
    """A table snapshot with its partition boundaries (``cuts``) and row counts (``folder_rows``)."""

    schema: str
    folders: list[str]
    cuts: list[int] | None = None
    folder_rows: Mapping[str, int] = {}

    def holding(self, partitions: Collection[str]) -> _TableVersion:
        """Return a version pruned to the given partitions and any unpartitioned folders."""
        selected_partitions = {None, *partitions}
        return _TableVersion(
            self.schema,
            [
                path
                for path in self.folders
                if _parse_partition_value(path) in selected_partitions
            ],
        )

    def without(self, folders: Collection[str]) -> _TableVersion:
        """Return a version that excludes the given folders."""
        return _TableVersion(
            self.schema, [path for path in self.folders if path not in folders]
        )


class Warehouse(Tables):
    """The committed tables in ``folder``. ``export_folder`` is required until the first commit."""

    def __init__(
        self, spark: SparkSession, folder: str, export_folder: str | None = None
    ) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self.guard: DeletionGuard | None = None
        self._lock = threading.RLock()
        manifest_files = files.list_names(spark, f"{self.folder}/{_MANIFESTS_FOLDER}")
        manifest = (
            self._load(int(manifest_files[-1].removesuffix(".json")))
            if manifest_files
            else {}
        )
        requested_path = export_folder and files.qualify_path(spark, str(export_folder))
        export_path = manifest.get("export", requested_path)
        if not export_path:
            raise InputError(
                f"{folder} is a new warehouse and needs an export to start from"
            )
        if requested_path and requested_path != export_path:
            raise InputError(
                f"{folder} was started from {export_path}, not from {requested_path}"
            )
        self.export = Export(spark, export_path)
        self._adopt(manifest)

    @classmethod
    def temporary(cls, spark: SparkSession, export_folder: str) -> Warehouse:
        """Create a warehouse in shared scratch space that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"), export_folder)

    def has(self, name: str) -> bool:
        return name in self._versions or self.export.has(name)

    def table(self, name: str) -> DataFrame:
        version = self._versions.get(name)
        return self._read(version) if version else self.export.table(name)

    def _side_records(self, kinds: Collection[str]) -> DataFrame:
        version = self._versions.get(SIDE_RECORD)
        return (
            self._read(version.holding(kinds)) if version else self.table(SIDE_RECORD)
        )

    def layout(self, name: str) -> PartitionLayout | None:
        """Return a billing table's partition layout, or ``None`` if no purge has partitioned it."""
        boundaries = self._versions[name].cuts if name in self._versions else None
        return None if boundaries is None else PartitionLayout(name, tuple(boundaries))

    def admit(
        self, ledger_df: DataFrame, names: Sequence[str], tables: Tables | None = None
    ) -> None:
        """Validate a ledger's deletions with the guard, if one is set. Raises if rejected."""
        if self.guard:
            self.guard(tables or self, ledger_df, names)

    @contextmanager
    def admitted(self, ledger_df: DataFrame, names: Sequence[str]) -> Iterator[None]:
        """Validate a ledger once, then disable the guard while the block deletes it in steps.

        The block must delete only rows listed in the ledger.
        """
        self.admit(ledger_df, names)
        saved_guard, self.guard = self.guard, None
        try:
            yield
        finally:
            self.guard = saved_guard

    def additions(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream the ``added_folder`` of each committed append to a table.

        Each row includes the ``number`` and ``notes`` of its commit. The table's files cannot be
        streamed directly, because aborted jobs leave uncommitted files among them.
        """
        reader = self.spark.readStream.schema(
            "number bigint, notes map<string, bigint>, added map<string, array<string>>"
        )
        manifests_df = reader.option("maxFilesPerTrigger", files_per_batch).json(
            f"{self.folder}/{_MANIFESTS_FOLDER}/*.json", multiLine=True
        )
        return manifests_df.withColumn(
            "added_folder", explode(col("added")[name])
        ).drop("added")

    def added_rows(self, additions_df: DataFrame, schema: str) -> DataFrame:
        """Read the rows referenced by one micro-batch of :meth:`additions`."""
        return self._read(
            _TableVersion(
                schema, collect_scalar(additions_df, collect_list("added_folder"))
            )
        )

    def refresh(self) -> None:
        """Load any manifests that other jobs have committed since the last refresh."""
        with self._lock:
            while files.exists(self.spark, self._manifest_path(self._number + 1)):
                self._adopt(self._load(self._number + 1))

    def paths(self, name: str) -> list[str]:
        """Return the file or folder paths of a table's current version."""
        if name not in self._versions:
            return [self.export.path(name)]
        return [f"{self.folder}/{folder}" for folder in self._versions[name].folders]

    def superseded(self) -> list[str]:
        """List unreferenced folders from old versions and aborted runs, for an operator to delete.

        Until they are deleted, purged rows remain recoverable and still use storage. Call this
        only when no job is running, because uncommitted transactions' folders are also listed.
        """
        active_paths = {path for name in self._versions for path in self.paths(name)}
        active_partition_roots = {
            path.rpartition(f"/{PARTITION_COLUMN}=")[0] for path in active_paths
        }

        def list_children(folder: str) -> list[str]:
            return [f"{folder}/{name}" for name in files.list_names(self.spark, folder)]

        write_dirs = (
            write_dir
            for table_dir in list_children(f"{self.folder}/tables")
            for write_dir in list_children(table_dir)
        )
        path_groups = (
            (
                list_children(write_dir)
                if write_dir in active_partition_roots
                else [write_dir]
            )
            for write_dir in write_dirs
        )
        return [
            path for paths in path_groups for path in paths if path not in active_paths
        ]

    def is_done(self, step: str, position: int = 0) -> bool:
        """Return whether a committed transaction completed ``step`` at or beyond ``position``."""
        return self._steps.get(step, -1) >= position

    @contextmanager
    def change(self, confirm: bool = True) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without error.

        If ``confirm`` is false, this is a dry run that builds DataFrames but writes nothing.
        """
        transaction = Transaction(self, confirm)
        yield transaction
        if confirm:
            self._publish(transaction)

    def _manifest_path(self, number: int) -> str:
        return f"{self.folder}/{_MANIFESTS_FOLDER}/{number:010d}.json"

    def _load(self, number: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path(number)))

    def _adopt(self, manifest: dict) -> None:
        self._number: int = manifest.get("number", 0)
        self._steps: dict[str, int] = manifest.get("steps", {})
        self._versions = {
            name: _TableVersion(
                **{key: version[key] for key in version.keys() & _TableVersion._fields}
            )
            for name, version in manifest.get("tables", {}).items()
        }

    def _read(self, version: _TableVersion) -> DataFrame:
        if not version.folders:
            return create_local_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(f"{self.folder}/{folder}" for folder in version.folders)
        )

    def _publish(self, transaction: Transaction) -> None:
        """Commit a transaction using optimistic concurrency control.

        Jobs that write to different tables, such as a purge and a stream, may run concurrently.
        """
        with self._lock:
            self.refresh()
            if any(
                self._versions.get(name) != transaction._base.get(name)
                for name in transaction._written
            ):
                raise ConcurrentChange(
                    f"another job changed the same tables in {self.folder}"
                )
            versions = {**self._versions, **transaction._written}
            manifest = {
                "number": self._number + 1,
                "export": self.export.folder,
                "steps": {**self._steps, **transaction._steps},
                "notes": transaction.notes,
                "added": transaction._added,
                "tables": {
                    name: version._asdict() for name, version in versions.items()
                },
            }
            path = self._manifest_path(manifest["number"])
            try:
                files.create_text_file(self.spark, path, json.dumps(manifest, indent=1))
            except FileExistsError as error:
                raise ConcurrentChange(
                    f"another job has just published {path}"
                ) from error
            self._adopt(manifest)
        logger.info(
            "published %s with %s", path, ", ".join(transaction._written) or "no tables"
        )


class Transaction(Tables):
    """A set of uncommitted writes. Reads through the transaction include its pending changes.

    ``notes`` holds numeric commit metadata for streams that consume the warehouse.
    """

    def __init__(self, warehouse: Warehouse, confirmed: bool) -> None:
        super().__init__(warehouse.spark)
        self.warehouse = warehouse
        self.confirmed = confirmed
        self.notes: dict[str, int] = {}
        self._base = warehouse._versions
        self._written: dict[str, _TableVersion] = {}
        self._added: dict[str, list[str]] = {}
        self._previewed: dict[str, DataFrame] = {}
        self._steps: dict[str, int] = {}

    def has(self, name: str) -> bool:
        return (
            name in self._written or name in self._previewed or self.warehouse.has(name)
        )

    def table(self, name: str) -> DataFrame:
        if name in self._written:
            return self.warehouse._read(self._written[name])
        if name in self._previewed:
            return self._previewed[name]
        return self.warehouse.table(name)

    def _side_records(self, kinds: Collection[str]) -> DataFrame:
        version = self._written.get(SIDE_RECORD)
        return (
            self.warehouse._read(version.holding(kinds))
            if version
            else self.table(SIDE_RECORD)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as stored.

        ``partition_by`` maps partition names to expressions; they do not become table columns.
        """
        if self.confirmed:
            self._written[name] = self._write(name, rows, partition_by)
        else:
            self._previewed[name] = rows
        return self.table(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return the new rows as stored."""
        exists = self.has(name)
        if not self.confirmed:
            self._previewed[name] = (
                self.table(name).unionByName(rows) if exists else rows
            )
            return rows
        if exists:
            # The export is read-only, so copy its table before the first append.
            current_version = self._version(name) or self._write(
                name, self.table(name), partition_by
            )
            appended = self._write(
                name, rows.to(StructType.fromDDL(current_version.schema)), partition_by
            )
            new_version = current_version._replace(
                folders=current_version.folders + appended.folders
            )
        else:
            appended = new_version = self._write(name, rows, partition_by)
        self._written[name] = new_version
        self._added.setdefault(name, []).extend(appended.folders)
        return self.warehouse._read(appended)

    def rewrite(
        self,
        layout: PartitionLayout,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        validate: Callable[[DataFrame], None] = lambda written_df: None,
    ) -> None:
        """Rewrite only the given partitions, or all if ``None``, by applying ``transform``.

        Rows not yet partitioned by this layout are also rewritten. Only the newly written data is
        read back, to be counted and passed to ``validate``.
        """
        name = layout.table
        read_version = self.warehouse._read
        current_version = self._version(name)
        folder_counts = {}
        if (
            partitions is not None
            and current_version
            and current_version.cuts == list(layout.cuts)
        ):
            current_counts = current_version.folder_rows.items()
            folder_counts = {
                path: count
                for path, count in current_counts
                if _parse_partition_value(path) not in partitions
            }
        source_df = (
            read_version(current_version.without(folder_counts))
            if current_version
            else self.table(name)
        )
        written_version = self._write(
            name, transform(source_df), {PARTITION_COLUMN: layout.part_of()}
        )
        written_df = read_version(written_version)
        counts_df = written_df.groupBy(layout.part_of()).count()
        partition_counts, _ = run_concurrently(
            self.spark, lambda: dict(counts_df.collect()), lambda: validate(written_df)
        )
        folder_counts |= {
            path: partition_counts[_parse_partition_value(path)]
            for path in written_version.folders
        }
        self._written[name] = _TableVersion(
            written_version.schema,
            list(folder_counts),
            list(layout.cuts),
            folder_counts,
        )

    def row_totals(self, name: str) -> Counter[str]:
        """Count rows per physical table or kind, scanning only folders with no recorded count."""
        version, totals = self._version(name), Counter()
        folder_counts = version.folder_rows if version else {}
        for path, count in folder_counts.items():
            totals[
                _parse_partition_value(path) if name == SIDE_RECORD else name
            ] += count
        if not version or len(folder_counts) < len(version.folders):
            uncounted_df = (
                self.warehouse._read(version.without(folder_counts))
                if version
                else self.table(name)
            )
            totals.update(
                dict(
                    with_row_identifiers(uncounted_df, name)
                    .groupBy("table_name")
                    .count()
                    .collect()
                )
            )
        return totals

    def folders(self, name: str) -> list[str] | None:
        """Return a table's post-commit folders, or ``None`` if it is still read from the export."""
        version = self._version(name)
        return version and version.folders

    def finish(self, step: str, position: int = 0) -> None:
        """Mark ``step`` as complete once this transaction commits."""
        self._steps[step] = position

    def require_none(self, violations_df: DataFrame, message: str) -> None:
        """Abort the transaction if a check on the written data returns any violations."""
        if not self.confirmed:
            return
        # An aggregate scans all partitions in parallel, whereas first() scans them incrementally.
        count, example = violations_df.agg(
            F.count("*"), first(to_json(struct("*")))
        ).first()
        if count:
            raise VerificationError(
                f"{message} ({count} in all), for example {example}"
            )

    def require_size(self, name: str, source_df: DataFrame) -> None:
        """Abort the transaction unless a written table's row count matches its source."""
        if self.confirmed and self.table(name).count() != source_df.count():
            raise VerificationError(f"{name} does not have as many rows as its source")

    def _version(self, name: str) -> _TableVersion | None:
        return self._written.get(name) or self._base.get(name)

    def _write(
        self, name: str, rows: DataFrame, partition_by: Mapping[str, Column] | None
    ) -> _TableVersion:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        partition_columns = dict(partition_by or {})
        writer = rows.withColumns(partition_columns).write.partitionBy(
            *partition_columns
        )
        writer.parquet(f"{self.warehouse.folder}/{folder}", compression="zstd")
        folders = [folder]
        if PARTITION_COLUMN in partition_columns:
            partition_dirs = files.list_names(
                self.spark, f"{self.warehouse.folder}/{folder}"
            )
            folders = [f"{folder}/{partition_dir}" for partition_dir in partition_dirs]
        return _TableVersion(rows.schema.toNullable().toDDL(), folders)


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any warehouse commits."""
    return files.exists(spark, f"{folder}/{_MANIFESTS_FOLDER}")


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open a folder as a warehouse or an export, so reports can run before and after a purge."""
    return (
        Warehouse(spark, folder)
        if is_warehouse(spark, folder)
        else Export(spark, folder)
    )
