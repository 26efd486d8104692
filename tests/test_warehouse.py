"""Test atomic warehouse commits and input validation."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelflife.errors import ConcurrentChange, InputError, VerificationError
from shelflife.reports.progress import deletion_progress_report
from shelflife.session import materialize, create_scratch_folder
from shelflife.sources.tables import Export
from shelflife.sources.warehouse import Warehouse, open_tables
from tests.comparison import collect_sorted_values
from tests.stops import reopen_warehouse, stop_at_write


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(contact=[{"contact_id": n} for n in (1, 2, 3)])


def contact_ids(tables):
    return collect_sorted_values(tables.table("contact"), "contact_id")


def test_change_is_not_visible_until_committed(spark, warehouse):
    with warehouse.change() as change:
        change.replace("contact", warehouse.table("contact").filter("contact_id > 1"))
        change.finish("trim")
        assert contact_ids(change) == [2, 3]
        assert contact_ids(reopen_warehouse(warehouse)) == [1, 2, 3]
    assert contact_ids(open_tables(spark, warehouse.folder)) == [2, 3]
    assert contact_ids(warehouse.export) == [1, 2, 3]
    assert reopen_warehouse(warehouse).is_done("trim")


def test_interrupted_change_commits_nothing_and_lists_folders_as_superseded(
    spark, warehouse
):
    with stop_at_write("extra"), warehouse.change() as change:
        change.replace("contact", warehouse.table("contact").limit(0))
        change.replace("extra", spark.range(3))
    assert contact_ids(reopen_warehouse(warehouse)) == [1, 2, 3]
    assert not reopen_warehouse(warehouse).has("extra")
    assert [Path(path).parent.name for path in warehouse.superseded()] == [
        "contact",
        "extra",
    ]


def test_failed_verification_commits_nothing(spark, warehouse):
    with pytest.raises(VerificationError, match="too large .2 in all"):
        with warehouse.change() as change:
            written_df = change.replace("extra", spark.range(3))
            change.require_none(written_df.filter("id > 0"), "too large")
    assert not reopen_warehouse(warehouse).has("extra")


def test_append_does_not_modify_source_export(warehouse):
    for _ in range(2):
        with warehouse.change() as change:
            change.append(
                "contact", warehouse.export.table("contact").filter("contact_id = 3")
            )
    assert contact_ids(reopen_warehouse(warehouse)) == [1, 2, 3, 3, 3]
    assert contact_ids(reopen_warehouse(warehouse).export) == [1, 2, 3]
    assert warehouse.superseded() == []


def test_concurrent_commits_conflict_only_on_same_table(spark, warehouse):
    def commit_table(writer, table_name):
        with writer.change() as change:
            change.replace(table_name, spark.range(1))

    second_writer = reopen_warehouse(warehouse)
    third_writer = reopen_warehouse(warehouse)
    commit_table(warehouse, "one")
    commit_table(second_writer, "other")
    with pytest.raises(ConcurrentChange):
        commit_table(third_writer, "one")
    assert reopen_warehouse(warehouse).paths("one") == warehouse.paths("one")
    assert reopen_warehouse(warehouse).has("other")


def test_warehouse_rejects_missing_or_different_export(spark, warehouse, empty_export):
    with pytest.raises(InputError, match="needs an export"):
        Warehouse(spark, warehouse.folder)
    with warehouse.change() as change:
        change.finish("start")
    with pytest.raises(InputError, match="was started from"):
        Warehouse(spark, warehouse.folder, empty_export)


def test_schema_error_lists_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(pa.table({"sm_usage_id": ["1"]}), tmp_path / "sm_usage.parquet")
    with pytest.raises(
        InputError, match="sm_usage_id is string, not bigint; guid is missing"
    ):
        Export(spark, tmp_path).table("sm_usage")


def test_int_ids_are_upcast_to_bigint_and_extra_columns_preserved(spark, tmp_path):
    id_columns = dict.fromkeys(
        ["sm_bill_id", "invoice_id", "tenant_id", "logical_unit_id"], [1]
    )
    int32_columns = {
        name: pa.array(values, pa.int32()) for name, values in id_columns.items()
    }
    bills = pa.table({**int32_columns, "payment_due_date": [""], "remark": ["kept"]})
    pq.write_table(bills, tmp_path / "sm_bill.parquet")
    dtypes = dict(Export(spark, tmp_path).table("sm_bill").dtypes)
    assert (dtypes["sm_bill_id"], dtypes["remark"]) == ("bigint", "string")


def test_missing_log_reads_as_empty_but_missing_export_raises(spark, tmp_path):
    assert deletion_progress_report(spark, tmp_path).count() == 0
    with pytest.raises(InputError, match="no export"):
        deletion_progress_report(spark, tmp_path / "mistyped")


def test_materialize_writes_to_checkpoint_dir(spark):
    input_files = materialize(spark.range(5)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert input_files and all(
        checkpoint_dir.removeprefix("file:") in path for path in input_files
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "step"
        )
