"""Tests that the CLI runs jobs in the active Spark session and reports failures through its exit code."""

import pytest

from tallyloom.cli import BATCH_JOBS, STREAMS, main
from tests.building import HEADER, make_csv_line, write_csv


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*BATCH_JOBS, *STREAMS} <= set(capsys.readouterr().out.split())


def test_report_includes_rows_from_batch_and_streaming_ingestion(
    spark, tmp_path, warehouse
):
    input_path = write_csv(
        tmp_path / "in" / "a.csv",
        HEADER,
        make_csv_line(sales=50),
        make_csv_line(sales=150),
    )
    for command in ("load_csv", "stream_ingest_files"):
        assert (
            main([command, "--input-path", input_path, "--warehouse", warehouse.root])
            == 0
        )
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "high_value_orders",
                "--data-dir",
                warehouse.root,
                "--threshold",
                "99.5",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert [row.sales for row in spark.read.parquet(output_path).collect()] == [
        150.0,
        150.0,
    ]


def test_failed_run_prints_report_and_returns_exit_code_1(tmp_path, warehouse, capsys):
    path_args = [
        "--input-path",
        str(tmp_path / "nowhere"),
        "--warehouse",
        warehouse.root,
    ]
    assert (
        main(["run_day", *path_args, "--run-id", "monday", "--retry-delay", "0"]) == 1
    )
    assert "upstream_failed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "load_csv",
        "land_csv",
        "ingest_new_files_only",
        "dedupe_sales_data",
        "upsert_sales_data",
        "partition_late_refresh",
        "monthly_sales_incremental",
    ],
)
def test_write_commands_require_warehouse_argument(capsys, command):
    with pytest.raises(SystemExit):
        main([command])
    assert capsys.readouterr().err.endswith(", --warehouse\n")
