"""Tests that streaming results are unaffected by arrival order, batch boundaries and crashes."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelflife.plans.range_purge import purge_by_range
from shelflife.sources.warehouse import Warehouse
from shelflife.specs import load_specs
from shelflife.streaming import aggregates, backlog, purge_logs, sink
from shelflife.streaming.backlog import unbilled_backlog
from tests.comparison import (
    assert_matches_sql,
    collect_sorted_rows,
    collect_sorted_values,
)
from tests.exports import OLD_TIMESTAMP, generate_random_tables, write_rows
from tests.stops import SimulatedCrash, reopen_warehouse, stop_at_write

MONITORS = {
    "stream_deletion_rate": (purge_logs.DELETION_RATE, ["deletion_log"]),
    "stream_reading_cutoffs": (aggregates.READING_CUTOFFS, ["reading"]),
    "stream_account_activity": (aggregates.account_activity(), ["side_record"]),
    "stream_unbilled_backlog": (unbilled_backlog(), ["reading", "sm_usage"]),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    (tmp_path / "export").mkdir()
    return Warehouse(spark, tmp_path / "warehouse", tmp_path / "export")


@pytest.fixture
def arrive(tmp_path):
    def write_file(table, file_index, rows):
        write_rows(
            tmp_path / "export" / f"{table}.parquet" / f"{file_index}.parquet",
            table,
            rows,
        )

    return write_file


def crash_during_publish(monitor, warehouse, published: bool):
    original_publish = Warehouse._publish

    def failing_publish(target, change):
        if published:
            original_publish(target, change)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", failing_publish)
        monitor.catch_up(reopen_warehouse(warehouse), files_per_batch=1)


@pytest.mark.parametrize("name", MONITORS)
def test_stream_matches_batch_result_with_shuffled_input_and_crashes(
    warehouse, arrive, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 3)
    monitor, input_tables = MONITORS[name]
    tables = generate_random_tables(seed=2)
    for table in input_tables:
        random.Random(0).shuffle(tables[table])

    def write_input_files(*file_indices):
        for table in input_tables:
            for file_index in file_indices:
                arrive(table, file_index, tables[table][file_index::5])

    write_input_files(0)
    monitor.catch_up(warehouse)
    write_input_files(1, 2)
    crash_during_publish(monitor, warehouse, published=False)
    crash_during_publish(monitor, warehouse, published=True)
    write_input_files(3, 4)
    result_df = monitor.catch_up(reopen_warehouse(warehouse), files_per_batch=1)
    assert_matches_sql(result_df, load_specs()[name], tmp_path / "export")


def test_backlog_excludes_billed_readings_regardless_of_arrival_order(
    warehouse, arrive
):
    def make_reading(reading_id, guid, unit_id):
        return dict(
            reading_id=reading_id,
            guid=guid,
            logical_unit_id=unit_id,
            date_imported=OLD_TIMESTAMP,
        )

    def collect_backlog():
        result_df = unbilled_backlog().catch_up(reopen_warehouse(warehouse))
        return collect_sorted_rows(
            result_df, "logical_unit_id", "deletable_readings", "min_reading_id"
        )

    arrive(
        "reading",
        0,
        [make_reading(1, "a", 7), make_reading(2, "b", 7), make_reading(3, "a", None)],
    )
    assert collect_backlog() == [(None, 1, 3), (7, 2, 1)]
    arrive(
        "sm_usage",
        0,
        [{"sm_usage_id": 1, "guid": "A"}, {"sm_usage_id": 2, "guid": "c"}],
    )
    assert collect_backlog() == [(7, 1, 2)]
    arrive("reading", 1, [make_reading(4, "c", 8), make_reading(5, None, None)])
    assert collect_backlog() == [(None, 1, 5), (7, 1, 2)]


def test_result_is_empty_without_input_files(warehouse):
    assert aggregates.READING_CUTOFFS.catch_up(warehouse).count() == 0


def test_micro_batch_reads_state_only_for_its_own_guids(warehouse, arrive):
    expired_fields = {"date_imported": OLD_TIMESTAMP}
    rows = [
        dict(reading_id=n, guid=str(n), logical_unit_id=n // 100, **expired_fields)
        for n in range(10**5)
    ]
    arrive("reading", 0, rows)
    unbilled_backlog().catch_up(warehouse)
    arrive("sm_usage", 0, [{"sm_usage_id": n, "guid": str(n)} for n in range(50, 1050)])
    query = unbilled_backlog().start(warehouse)
    query.awaitTermination()

    (operators,) = (
        batch.stateOperators for batch in query.recentProgress if batch.numInputRows
    )
    operator_metrics = [operator.customMetrics for operator in operators]
    assert sum(operator.numRowsTotal for operator in operators) > 10**5
    assert (
        1000
        <= sum(metrics["rocksdbGetCount"] for metrics in operator_metrics)
        < 15 * 1000
    )
    assert (
        sum(
            metrics["rocksdbTotalBytesReadThroughIterator"]
            for metrics in operator_metrics
        )
        == 0
    )
    updated_df = unbilled_backlog().read(warehouse).filter("logical_unit_id <= 10")
    assert collect_sorted_rows(updated_df) == [
        (0, 50, 0, 49, OLD_TIMESTAMP),
        (10, 50, 1050, 1099, OLD_TIMESTAMP),
    ]


def test_null_blank_and_hot_guids_and_hot_meter_do_not_cause_skew(
    spark, warehouse, arrive
):
    def make_readings(start_id, guid):
        shared_fields = {
            "guid": guid,
            "logical_unit_id": 7,
            "date_imported": OLD_TIMESTAMP,
        }
        return [
            {"reading_id": n, **shared_fields} for n in range(start_id, 3_000_000, 1000)
        ]

    monitor = unbilled_backlog()
    arrive("reading", 0, make_readings(1, None) + make_readings(2, "hot"))
    monitor.catch_up(warehouse)
    arrive("reading", 1, make_readings(3, backlog.BLANK_GUID))
    arrive("sm_usage", 0, [{"sm_usage_id": n, "guid": "HOT"} for n in range(500)])
    assert collect_sorted_rows(monitor.catch_up(warehouse)) == [
        (7, 6000, 1, 2_999_003, OLD_TIMESTAMP)
    ]
    assert (
        max(collect_sorted_values(warehouse.table(monitor.name), "deletable_readings"))
        < 200
    )

    checkpoint_dir = f"{warehouse.folder}/_streams/{monitor.name}"
    operators_df = spark.read.format("state-metadata").load(checkpoint_dir)
    join_operator_id = (
        operators_df.filter("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    state_df = spark.read.format("statestore").load(
        checkpoint_dir, operatorId=join_operator_id, joinSide="left"
    )
    rows_per_partition = collect_sorted_values(
        state_df.groupBy("partition_id").count(), "count"
    )
    assert sum(rows_per_partition) == 6000 and max(rows_per_partition) < 6000 / 4


def test_account_activity_uses_rocksdb_and_restores_session_conf(
    spark, warehouse, arrive
):
    arrive("side_record", 0, generate_random_tables(seed=2)["side_record"])
    aggregates.account_activity().catch_up(warehouse)
    assert list(Path(warehouse.folder, "_streams").rglob("*.changelog"))
    assert [spark.conf.get(key, None) for key in sink.ROCKSDB_STATE_STORE_CONF] == [
        None
    ] * 3


def test_monitors_read_only_published_purge_logs(warehouse_of, tmp_path):
    existing_entry = dict(
        log_id=1, table_name="log", batch_start_id=1, batch_end_id=9, records_deleted=5
    )
    warehouse = warehouse_of(
        reading=[
            {"reading_id": n, "date_imported": OLD_TIMESTAMP} for n in range(1, 101)
        ],
        deletion_log=[{**existing_entry, "deleted_at": OLD_TIMESTAMP}],
    )
    report = tmp_path / "report.json"
    report.write_text(json.dumps({"reading_cutoff": 100}))
    progress_monitor = purge_logs.purge_progress(every=4)

    def count_deleted():
        return sum(
            collect_sorted_values(
                purge_logs.DELETION_RATE.catch_up(warehouse), "records_deleted"
            )
        )

    # The first write copies the export's log, so the third write belongs to the second wave.
    with stop_at_write("deletion_log", occurrence=3):
        purge_by_range(
            reopen_warehouse(warehouse), str(report), width=10, waves=2, confirm=True
        )
    assert collect_sorted_rows(progress_monitor.catch_up(warehouse)) == [
        (4, 10, 40, 40, 60, 40),
        (5, 10, *[50] * 4),
    ]
    assert count_deleted() == 5 + 50
    purge_by_range(reopen_warehouse(warehouse), str(report), width=10, confirm=True)
    assert collect_sorted_values(
        progress_monitor.catch_up(warehouse), "total_deleted"
    ) == [40, 80, 100]
    assert count_deleted() == 5 + 100


def test_lagging_monitor_stores_correct_totals_and_ranks_each_range_once(
    warehouse_of, tmp_path, monkeypatch
):
    expired_readings = [
        {"reading_id": n, "date_imported": OLD_TIMESTAMP} for n in range(1, 91)
    ]
    warehouse = warehouse_of(reading=expired_readings)
    report = tmp_path / "report.json"
    report.write_text(json.dumps({"reading_cutoff": 90}))
    purge_by_range(warehouse, str(report), width=10, waves=3, confirm=True)
    original_milestones = purge_logs._milestones
    ranked_counts = []
    stored_rows = []

    def spy_milestones(previous_df, ranges_df, *args):
        result_df = original_milestones(previous_df, ranges_df, *args)
        ranked_counts.append(ranges_df.count())
        stored_rows.append(
            collect_sorted_rows(
                result_df, "batches_done", "total_batches", "records_remaining"
            )
        )
        return result_df

    monkeypatch.setattr(purge_logs, "_milestones", spy_milestones)
    purge_logs.purge_progress(every=4).catch_up(warehouse, files_per_batch=1)
    assert ranked_counts == [3, 3, 3]
    assert stored_rows == [
        [(3, 9, 60)],
        [(4, 9, 50), (6, 9, 30)],
        [(4, 9, 50), (8, 9, 10), (9, 9, 0)],
    ]
