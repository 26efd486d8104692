from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col

from shelflife.functions import dates
from shelflife.functions.measures import exceeds_percent, percent
from shelflife.operators.frames import create_local_df


def evaluate(spark, schema, rows, *columns):
    return [
        tuple(row)
        for row in create_local_df(spark, rows, schema).select(*columns).collect()
    ]


def test_parses_only_valid_timestamps_in_exact_format(spark):
    # The malformed strings are synthetic test data.
    expected = {
        "2020-02-29 23:59:59": (datetime(2020, 2, 29, 23, 59, 59), None),
        "9999-12-31 00:00:00": (datetime(9999, 12, 31), None),
        None: (None, None),
        "0000-00-00 00:00:00": (None, "zero_date"),
        "0000-01-01 00:00:00": (None, "unreadable"),
        "2019-02-29 00:00:00": (None, "unreadable"),
        "2020-01-01": (None, "unreadable"),
        "2020-01-01 00:00:00\n": (None, "unreadable"),
        "2020-01-01 24:00:00": (None, "unreadable"),
    }
    columns = dates.parse_timestamp("text"), dates.classify_invalid_timestamp("text")
    assert evaluate(spark, "text string", zip(expected), *columns) == list(
        expected.values()
    )


def test_timestamps_are_unaffected_by_session_time_zone_dst_gap(spark):
    timestamps = [
        datetime(2021, 3, 14, 2, 30, 1, 5),
        datetime(1899, 12, 31, 23, 59, 59, 999_999),
    ]
    round_trip = dates.from_microseconds(dates.to_microseconds("time"))
    actual = evaluate(
        spark,
        "time timestamp_ntz",
        zip(timestamps),
        round_trip,
        dates.hour_start("time"),
    )
    assert actual == [
        (ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps
    ]


def test_percent_rounds_half_up_and_handles_large_counts(spark):
    rows = [(1, 800), (201, 20_000), (2, 3), (0, 0), (10**17, 4 * 10**17)]
    actual = evaluate(spark, "a bigint, b bigint", rows, percent(col("a"), col("b")))
    assert actual == [
        (pct and Decimal(pct),) for pct in ("0.13", "1.01", "66.67", None, "25")
    ]


def test_exceeds_percent_is_false_at_exact_threshold(spark):
    exceeds_half = exceeds_percent(col("a"), col("b"), 50)
    actual = evaluate(
        spark, "a bigint, b bigint", [(5, 10), (500_001, 10**6), (0, 0)], exceeds_half
    )
    assert actual == [(False,), (True,), (False,)]
