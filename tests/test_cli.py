"""Test the CLI in-process using the test SparkSession."""

import inspect
from pathlib import Path

import pytest

from shelflife import cli
from shelflife.sources.warehouse import Warehouse
from tests.commands import get_confirmation_options, run
from tests.comparison import collect_sorted_rows, collect_sorted_values
from tests.exports import RECENT_TIMESTAMP, OLD_TIMESTAMP, write_rows


@pytest.fixture
def export(export_of):
    timestamps = enumerate([OLD_TIMESTAMP, RECENT_TIMESTAMP, RECENT_TIMESTAMP], start=1)
    return export_of(
        reading=[
            {"reading_id": n, "reading_date": t, "date_imported": t}
            for n, t in timestamps
        ]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_option(command):
    parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required <= cli.OPTIONS.keys() | cli.ARGUMENT_FACTORIES.keys()


def test_identify_dry_run_and_execute_end_to_end(spark, export, tmp_path, capsys):
    report = tmp_path / "report.json"
    warehouse = tmp_path / "warehouse"
    assert run("identify", "--export", export, "--report", report) == 0
    assert run("dry-run", "--export", export, "--report", report) == 0
    execute_cmd = [
        "execute",
        "--export",
        export,
        "--warehouse",
        warehouse,
        "--report",
        report,
    ]
    assert run(*execute_cmd, "--target", "reading") == 0
    assert "preview" in capsys.readouterr().out and not warehouse.exists()

    confirm_args = get_confirmation_options(capsys, *execute_cmd, "--target", "reading")
    assert run(*execute_cmd, "--target", "reading", *confirm_args) == 1
    assert "requires a backup" in capsys.readouterr().err and not warehouse.exists()
    assert (
        run(
            *execute_cmd,
            "--target",
            "reading",
            "--backup",
            tmp_path / "backup",
            *confirm_args,
        )
        == 0
    )
    assert collect_sorted_values(
        Warehouse(spark, warehouse).table("reading"), "reading_id"
    ) == [2, 3]
    assert run("size", "--warehouse", warehouse, "--output", tmp_path / "sizes") == 0
    sizes_df = spark.read.parquet(str(tmp_path / "sizes"))
    assert ("reading", 2) in collect_sorted_rows(sizes_df, "table_name", "row_count")


def test_purge_requires_preview_with_matching_inputs(spark, export, tmp_path, capsys):
    report = tmp_path / "report.json"
    warehouse = tmp_path / "warehouse"
    path_args = ["--export", export, "--warehouse", warehouse, "--report", report]
    purge_cmd = ["purge-readings", *path_args]

    def assert_preview_required(*args):
        assert run(*args, "--backup", tmp_path / "backup") == 1
        assert "requires a preview" in capsys.readouterr().err

    report.write_text('{"reading_cutoff": 2}')
    confirm_args = get_confirmation_options(capsys, *purge_cmd)
    assert_preview_required(*purge_cmd, "--confirm")
    assert_preview_required("purge-readings-by-id", *path_args, *confirm_args)
    assert_preview_required(*purge_cmd, *confirm_args, "--reading-years", 0)
    assert_preview_required(*purge_cmd, *confirm_args, "--up-to", 1)
    report.write_text('{"reading_cutoff": 3}')
    assert_preview_required(*purge_cmd, *confirm_args)

    confirm_args = get_confirmation_options(capsys, *purge_cmd)
    write_rows(Path(export, "sm_usage.parquet"), "sm_usage", [{"sm_usage_id": 1}])
    assert_preview_required(*purge_cmd, *confirm_args)
    assert not warehouse.exists() and not (tmp_path / "backup").exists()

    confirm_args = get_confirmation_options(capsys, *purge_cmd)
    assert (
        run(*purge_cmd, *confirm_args, "--waves", 2, "--backup", tmp_path / "backup")
        == 0
    )
    assert collect_sorted_values(
        Warehouse(spark, warehouse).table("reading"), "reading_id"
    ) == [2, 3]
    assert_preview_required(*purge_cmd, *confirm_args)


def test_full_cleanup_accepts_confirmation_with_new_report_path(
    export, tmp_path, capsys
):
    full_cmd = [
        "full",
        "--export",
        export,
        "--warehouse",
        tmp_path / "w",
        "--backup",
        tmp_path / "b",
    ]
    confirm_args = get_confirmation_options(
        capsys, *full_cmd, "--report", tmp_path / "previewed.json"
    )
    assert run(*full_cmd, "--report", tmp_path / "executed.json", *confirm_args) == 0


def test_policy_can_skip_preview_for_scheduled_jobs(spark, export, tmp_path):
    (tmp_path / "policy.toml").write_text(
        "require_dry_run = false\nrequire_backup = false"
    )
    cleanup_cmd = [
        "monthly-cleanup",
        "--run-date",
        "2025-08-01",
        "--policy",
        tmp_path / "policy.toml",
    ]
    assert (
        run(
            *cleanup_cmd,
            "--export",
            export,
            "--warehouse",
            tmp_path / "work",
            "--confirm",
        )
        == 0
    )
    assert collect_sorted_values(
        Warehouse(spark, tmp_path / "work").table("reading"), "reading_id"
    ) == [2, 3]


@pytest.mark.parametrize(
    ("overrides", "staged"), [([], 3), (["--reading-years", 20], 0)]
)
def test_job_applies_policy_file_and_cli_overrides(
    spark, export, tmp_path, overrides, staged
):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("reading_years = 1")
    stage_cmd = [
        "stage-readings",
        "--export",
        export,
        "--warehouse",
        tmp_path / "work",
        *overrides,
    ]
    run(
        *stage_cmd,
        "--policy",
        policy_path,
        "--as-of",
        "2026-07-01",
        "--output",
        tmp_path / "staged",
    )
    assert spark.read.parquet(str(tmp_path / "staged")).count() == staged


def test_report_falls_back_to_export_when_warehouse_is_empty(export, tmp_path, capsys):
    assert (
        run("usage-linkage", "--export", export, "--warehouse", tmp_path / "work") == 0
    )
    assert "|reading_without_usage|3 " in capsys.readouterr().out


def test_fails_fast_when_output_folder_is_not_empty(export, tmp_path):
    stage_cmd = [
        "stage-readings",
        "--export",
        export,
        "--warehouse",
        tmp_path / "work",
        "--confirm",
    ]
    assert run(*stage_cmd, "--output", export) == 1
    assert not (tmp_path / "work").exists()


def test_input_error_prints_one_line_and_exits_nonzero(export, tmp_path, capsys):
    missing_report = Path(tmp_path, "missing.json")
    assert run("dry-run", "--export", export, "--report", missing_report) == 1
    assert (
        capsys.readouterr().err
        == f"shelflife: there is no cutoff report at {missing_report}\n"
    )
