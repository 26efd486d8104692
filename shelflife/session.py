"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelflife.errors import InputError
from shelflife.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A purge of many tables builds thousands of expressions and over a hundred generated classes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# The scratch folders of the innermost ``scratch_scope``, if there is one.
_job_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("job_folders")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with skew join handling. Master and resources are left to ``spark-submit``."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def _create_temporary_folder(
    spark: SparkSession, purpose: str
) -> files.TemporaryFolder:
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = f"file:{tempfile.gettempdir()}"
    return files.TemporaryFolder(spark, root_dir, f"shelflife-{purpose}")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Inside a :func:`scratch_scope` it lasts only as long as that. Only a local session may do
    without the setting; it gets a folder of the machine's own.
    """
    folder = _create_temporary_folder(spark, purpose)
    _job_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. DataFrames that read them must not outlive it."""
    folders: list[files.TemporaryFolder] = []
    token = _job_folders.set(folders)
    try:
        yield
    finally:
        _job_folders.reset(token)
        for folder in folders:
            folder.remove()


def _written(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, using ``spark`` if given.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the Parquet
    output gives the optimizer accurate size statistics and allows column pruning downstream.
    """
    spark = spark or rows.sparkSession
    return _written(spark, rows, create_scratch_folder(spark, "step"))


class MaterializedResult:
    """A job's output, written to shared storage and exposed as ``rows``.

    The job's intermediate results are deleted when it finishes or fails, so it must not leak any
    other DataFrame. A chain of jobs that releases each result once the next is written stores only
    two results at a time.
    """

    def __init__(self, spark: SparkSession, job: Callable[[], DataFrame]) -> None:
        self._folder = _create_temporary_folder(spark, "result")
        with scratch_scope():
            self.rows = _written(spark, job(), self._folder.path)

    def release(self) -> None:
        """Delete the stored output, invalidating ``rows`` and any DataFrame derived from it."""
        self._folder.remove()


class LazyValue(Generic[Result]):
    """A thread-safe value that is computed on first access and then cached."""

    def __init__(self, compute: Callable[[], Result]) -> None:
        self._compute = cache(compute)
        self._lock = threading.Lock()

    def __call__(self) -> Result:
        with self._lock:
            return self._compute()


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small tables do not wait for large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
