"""Table dumps in JSON Lines format, readable without Spark and with microsecond precision.

JSON is used rather than CSV because it distinguishes nulls from empty strings and escapes line
breaks, which keeps each row on one line. A verified dump also has a CSV inventory with the size
and SHA-256 checksum of each file.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, regexp_extract, sha2, when

from shelflife.errors import InputError, VerificationError
from shelflife.session import parallel_map
from shelflife.sources import files
from shelflife.sources.tables import Tables

_MANIFEST_FILE = "manifest.json"
_COMPLETE_MARKER = "COMPLETE"
_INVENTORY_PREFIX = "inventory-"
_INVENTORY_SCHEMA = "file string, bytes bigint, sha256 string"
_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "zlib.compress.level": "BEST_SPEED",
    # Gzip files are not splittable, so cap their size to allow parallel verification.
    "maxRecordsPerFile": "1000000",
}


class TextDump(Tables):
    """A self-contained dump, read using only its folder and manifest."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder
        if not files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
            raise InputError(f"there is no dump in {folder}")
        self.manifest = json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))

    @classmethod
    def create(
        cls,
        tables: Tables,
        names: Sequence[str],
        folder: str,
        compression: str = "gzip",
    ) -> TextDump:
        """Write one new folder per table, then a manifest with their schemas and row counts."""
        if files.list_names(tables.spark, folder):
            raise InputError(f"{folder} is not empty; a dump needs a folder of its own")

        def dump_table(name: str) -> dict:
            observation = Observation()
            df = tables.table(name).observe(observation, count("*").alias("rows"))
            df.write.options(**_WRITE_OPTIONS).json(
                f"{folder}/{name}", compression=compression
            )
            return {
                "schema": df.schema.toNullable().toDDL(),
                "rows": observation.get["rows"],
            }

        manifest = dict(zip(names, parallel_map(tables.spark, dump_table, names)))
        files.create_text_file(
            tables.spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
        )
        return cls(tables.spark, folder)

    def has(self, name: str) -> bool:
        return name in self.manifest

    def table(self, name: str) -> DataFrame:
        schema = self.manifest[name]["schema"]
        return self.spark.read.json(f"{self.folder}/{name}", schema, mode="FAILFAST")

    def is_complete(self) -> bool:
        """Return whether the dump has been verified."""
        return files.exists(self.spark, f"{self.folder}/{_COMPLETE_MARKER}")

    def checksums(self) -> DataFrame:
        """Compute ``file``, ``bytes`` and ``sha256`` for every readable file on the executors."""
        reader = self.spark.read.format("binaryFile")
        files_df = reader.load(
            self.folder, recursiveFileLookup=True, ignoreCorruptFiles=True
        )
        relative_path = regexp_extract("path", r"([^/]+/part-[^/]+|[^/]+)\z", 1)
        dump_files_df = files_df.filter(
            (relative_path != _COMPLETE_MARKER)
            & ~relative_path.startswith(_INVENTORY_PREFIX)
        )
        return dump_files_df.select(relative_path, "length", sha2("content", 256)).toDF(
            "file", "bytes", "sha256"
        )

    def mark_complete(self, checksums_df: DataFrame) -> None:
        """Save the given :meth:`checksums` as the inventory and mark the dump as verified."""
        inventory_name = f"{_INVENTORY_PREFIX}{uuid.uuid4().hex}"
        checksums_df.write.csv(f"{self.folder}/{inventory_name}", header=True)
        files.create_text_file(
            self.spark, f"{self.folder}/{_COMPLETE_MARKER}", f"{inventory_name}\n"
        )

    def inventory_name(self) -> str:
        """Return a verified dump's inventory name, which is unique to the dump and its copies."""
        return files.read_text(self.spark, f"{self.folder}/{_COMPLETE_MARKER}").strip()

    def damaged_files(self) -> DataFrame:
        """Return each ``file`` of a verified dump that differs from the inventory, with the reason."""
        name = self.inventory_name()
        if not name.startswith(_INVENTORY_PREFIX) or not files.exists(
            self.spark, f"{self.folder}/{name}"
        ):
            raise VerificationError(f"the dump in {self.folder} has lost its inventory")
        reader = self.spark.read.options(header=True, ignoreCorruptFiles=True)
        expected_df = reader.csv(f"{self.folder}/{name}", _INVENTORY_SCHEMA)
        actual_df = self.checksums()
        mismatch_reason = (
            when(actual_df.sha256.isNull(), "missing or unreadable")
            .when(expected_df.sha256.isNull(), "not in the inventory")
            .when(actual_df.sha256 != expected_df.sha256, "changed")
        )
        return (
            expected_df.join(actual_df, "file", "full")
            .select("file", mismatch_reason.alias("problem"))
            .dropna()
        )
