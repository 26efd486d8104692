"""Tests that MaterializedResult cleans up only its own job's intermediate tables."""

import pytest

from shelflife.session import MaterializedResult, parallel_map, materialize
from tests.comparison import collect_sorted_rows


@pytest.fixture
def stored_tables(spark, tmp_path, monkeypatch):
    """Use a per-test scratch directory and return a function that counts its tables."""
    original_get = spark.conf.get

    def patched_get(_, key, *default):
        return (
            str(tmp_path)
            if key == "spark.checkpoint.dir"
            else original_get(key, *default)
        )

    monkeypatch.setattr(type(spark.conf), "get", patched_get)
    return lambda: len(list(tmp_path.glob("*/rows")))


def test_job_keeps_result_and_cleans_up_intermediate_tables(spark, stored_tables):
    earlier_df = materialize(spark.range(2))

    def job():
        first_df, second_df = parallel_map(
            spark, materialize, [earlier_df, spark.range(5, 6)]
        )
        return materialize(first_df.union(second_df))

    result = MaterializedResult(spark, job)
    assert stored_tables() == 2
    assert collect_sorted_rows(result.rows) == [(0,), (1,), (5,)]

    later_df = materialize(result.rows)
    result.release()
    assert stored_tables() == 2
    assert (earlier_df.count(), later_df.count()) == (2, 3)


def test_failed_job_cleans_up_intermediate_tables(spark, stored_tables):
    def job():
        materialize(spark.range(1))
        raise KeyError("stopped")

    with pytest.raises(KeyError):
        MaterializedResult(spark, job)
    assert stored_tables() == 0
