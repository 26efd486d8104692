"""Read access to the billing tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from shelflife.errors import InputError
from shelflife.operators.frames import create_local_df, collect_scalar, union_all
from shelflife.session import parallel_map
from shelflife.sources import files
from shelflife.sources.schemas import (
    DECLARED_SCHEMAS,
    SIDE_RECORD,
    group_by_physical_table,
    enforce_schema,
    id_column,
    schema_of,
)

_STARTED_MARKER = "STARTED"
_MANIFEST_FILE = "manifest.json"


def with_row_identifiers(df: DataFrame, physical_table: str) -> DataFrame:
    """Add ``table_name`` (the table or kind) and ``row_id`` columns to a physical table's rows."""
    table_name_col = (
        col("source_table") if physical_table == SIDE_RECORD else lit(physical_table)
    )
    return df.withColumns(
        {"table_name": table_name_col, "row_id": col(id_column(physical_table))}
    )


class Tables(ABC):
    """A consistent set of named tables that decouples rules and reports from storage."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return all rows of a physical table."""

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether a physical table exists."""

    def require(self, *names: str) -> None:
        """Fail fast unless the tables exist and match their declared schemas."""
        parallel_map(self.spark, self.table, names)

    def table_or_empty(self, name: str, schema: str) -> DataFrame:
        """Return a table, or an empty DataFrame with ``schema`` if it does not exist yet."""
        return (
            self.table(name)
            if self.has(name)
            else create_local_df(self.spark, [], schema)
        )

    def kinds(self, *kinds: str) -> DataFrame:
        """Return the ``side_record`` rows of the given kinds."""
        return self._side_records(kinds).filter(col("source_table").isin(*kinds))

    def _side_records(self, kinds: Collection[str]) -> DataFrame:
        """Return at least the rows of the given kinds. Subclasses may prune other partitions."""
        return self.table(SIDE_RECORD)

    def labelled(self, *names: str) -> DataFrame:
        """Return one table, or any number of kinds, with ``table_name`` and ``row_id`` added."""
        (physical_table,) = group_by_physical_table(names)
        return with_row_identifiers(
            (
                self.table(physical_table)
                if physical_table in names
                else self.kinds(*names)
            ),
            physical_table,
        )

    def row_ids(self, names: Iterable[str], *columns: str) -> DataFrame:
        """Select ``table_name``, ``row_id`` and ``columns`` from the given tables and kinds."""
        return union_all(
            self.labelled(*group).select("table_name", "row_id", *columns)
            for group in group_by_physical_table(names).values()
        )

    def row_counts(self, names: Collection[str]) -> DataFrame:
        """Count rows per ``table_name``, including zeros. ``side_record`` expands to its kinds."""
        zero_counts = [(name, 0) for name in names if name != SIDE_RECORD]
        return (
            self.row_ids(names)
            .select("table_name", lit(1).alias("rows"))
            .unionByName(
                create_local_df(self.spark, zero_counts, "table_name string, rows int")
            )
            .groupBy("table_name")
            .agg(F.sum("rows").alias("row_count"))
        )

    def stored_sizes(self, names: Iterable[str]) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for each physical table."""
        return union_all(
            self.table(name).agg(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in names
        )


class TableOverlay(Tables):
    """A view of ``base`` with some tables overridden, for running a rule on a subset of the data."""

    def __init__(self, base: Tables, overrides: Mapping[str, DataFrame]) -> None:
        super().__init__(base.spark)
        self._base, self._replaced = base, overrides

    def has(self, name: str) -> bool:
        return name in self._replaced or self._base.has(name)

    def table(self, name: str) -> DataFrame:
        return (
            self._replaced[name] if name in self._replaced else self._base.table(name)
        )

    def _side_records(self, kinds: Collection[str]) -> DataFrame:
        is_overridden = SIDE_RECORD in self._replaced
        return (
            self._replaced[SIDE_RECORD]
            if is_overridden
            else self._base._side_records(kinds)
        )


class Export(Tables):
    """A read-only folder with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        if not files.exists(spark, self.folder):
            raise InputError(f"there is no export at {self.folder}")
        if self._has_file(_STARTED_MARKER) and not self._has_file(_MANIFEST_FILE):
            raise InputError(f"the export at {self.folder} was never finished")
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> Export:
        """Create an empty export that other readers cannot open until :meth:`finish` is called.

        Otherwise, a partially written usage table would make billed readings look deletable.
        """
        if files.list_names(spark, folder):
            raise InputError(
                f"{folder} is not empty; an export needs a folder of its own"
            )
        files.create_folder(spark, folder)
        export = cls(spark, folder)
        files.create_text_file(spark, f"{export.folder}/{_STARTED_MARKER}", "")
        return export

    def finish(self, manifest: Mapping) -> None:
        """Mark the export as complete by writing the manifest that describes its tables."""
        files.create_text_file(
            self.spark,
            f"{self.folder}/{_MANIFEST_FILE}",
            json.dumps(manifest, indent=1),
        )

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            if not self.has(name):
                raise InputError(f"no table {name} in {self.folder}")
            df = self.spark.read.parquet(self.path(name))
            self._opened[name] = (
                enforce_schema(name, df) if name in DECLARED_SCHEMAS else df
            )
        return self._opened[name]

    def stamp(self, names: Iterable[str]) -> int:
        """Fingerprint the tables' file metadata to detect changes without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        metadata_hash = xxhash64("path", "length", "modificationTime").cast(
            "decimal(28,0)"
        )
        return int(
            collect_scalar(
                reader.load(list(map(self.path, names))), F.sum(metadata_hash)
            )
            or 0
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Stream a table's existing and newly arriving files with the declared schema."""
        if files.list_names(self.spark, self.path(name)):
            self.require(name)
        reader = self.spark.readStream.schema(schema_of(name))
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        glob_pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            glob_pattern
        )

    def _has_file(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{name}")
