"""Tests that each report and job returns the same result as its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from shelflife.catalog import SIMULATIONS, REPORTS
from shelflife.specs import load_specs
from tests.comparison import assert_matches_sql

QUERIES = {**REPORTS, **SIMULATIONS}
SPECS = load_specs()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def compare(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    assert_matches_sql(result_df, SPECS[name], folder)
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every DataFrame written to Parquet for unscalable operators."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", check_and_write):
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, checked_writes):
    """Run the selected comparisons concurrently, since each small query uses only one core."""
    selected_cases = [
        (item.callspec.params["export"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == "test_result_matches_statement"
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (export, name): pool.submit(
            compare, spark, request.getfixturevalue(export), name
        )
        for export, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_only_estimates_and_file_size_reports_lack_sql_spec():
    assert QUERIES.keys() ^ SPECS.keys() == {
        "approx_owner_counts",
        "approx_purge_horizons",
        "line_date_model",
        "reclaimed_storage_report",
        "sampled_deletion_estimate",
    }


@pytest.mark.parametrize("export", ["sample_export", "tangled_export", "empty_export"])
@pytest.mark.parametrize("name", sorted(SPECS))
def test_result_matches_statement(comparisons, export, name):
    comparisons[export, name].result()
