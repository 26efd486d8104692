"""Tests that joins split skewed partitions and handle null and duplicate join keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelflife.operators.frames import create_local_df
from shelflife.operators.joins import flag_matches, matched, unmatched
from shelflife.rules.readings import filter_unbilled
from tests.comparison import collect_sorted_rows

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def has_skew_split(df) -> bool:
    agg_df = df.agg(F.max(F.hash("*")))
    agg_df.collect()
    return "skew=true" in agg_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark, settings):
    """Return a skewed DataFrame in which a third of the rows share one join key."""
    settings(SKEW_JOIN_CONF)
    return spark.range(0, 300_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


def test_null_keys_do_not_match_and_duplicate_keys_do_not_fan_out(spark):
    df = create_local_df(spark, [(1, 10), (2, 20), (3, None)], "id int, key int")
    keys_df = create_local_df(spark, [(10,), (10,), (None,)], "key int")
    assert collect_sorted_rows(matched(df, keys_df)) == [(1, 10)]
    assert collect_sorted_rows(unmatched(df, keys_df)) == [(2, 20), (3, None)]
    flagged_df = flag_matches(df, keys_df, "found")
    assert collect_sorted_rows(flagged_df) == [
        (1, 10, True),
        (2, 20, False),
        (3, None, False),
    ]


@pytest.mark.parametrize(
    "join", [matched, unmatched, lambda *dfs: flag_matches(*dfs, "found")]
)
def test_hot_key_triggers_skew_split(lopsided, join):
    assert has_skew_split(join(lopsided, lopsided.filter("id < 9000").select("key")))


def test_plain_join_to_aggregate_does_not_trigger_skew_split(lopsided):
    keys_df = lopsided.filter("id < 9000").select("key").distinct()
    assert not has_skew_split(lopsided.join(keys_df, "key", "left_anti"))


def test_null_reading_guids_trigger_skew_split(lopsided):
    readings_df = lopsided.select("id", expr("string(nullif(key, 0))").alias("guid"))
    assert has_skew_split(filter_unbilled(readings_df, readings_df.filter("id < 9000")))
