"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import write_tables


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast, so groups and ranges span multiple tasks."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def folder_of(spark, tmp_path):
    """Factory that writes the given corpus tables and returns their folder."""
    return lambda **tables: write_tables(tmp_path / "corpus", **tables)
