"""Shared fixtures for the Spark session and test exports."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelflife.session import build_session
from shelflife.sources.warehouse import Warehouse
from tests.exports import generate_random_tables, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        # Allow two attempts per task, so tests can simulate task failures as on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("shelflife tests", conf)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_export() -> str:
    """A realistic export of about 50,000 rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tangled_export(spark, tmp_path_factory) -> str:
    """A small export full of nulls, ties, dangling ids, cycles and dates at retention cutoffs."""
    return write_export(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_export(spark, tmp_path_factory) -> str:
    """An export in which every table is empty."""
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def export_of(spark, tmp_path):
    """Factory that writes an export of the given rows and returns its folder."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def warehouse_of(spark, tmp_path, export_of):
    """Factory that creates a warehouse over an export of the given rows."""
    return lambda **tables: Warehouse(
        spark, tmp_path / "warehouse", export_of(**tables)
    )


@pytest.fixture
def tangled_warehouse(spark, tmp_path, tangled_export) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse", tangled_export)
