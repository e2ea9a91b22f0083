"""Tests for loading CSV files into the warehouse. All files and their defects are synthetic."""

import gzip
from datetime import timedelta

import pytest

from tallyloom.plans.ingest.load import land_csv, load_csv, load_new_files
from tallyloom.plans.statements import load_statement
from tallyloom.schemas import SALES_DATA
from tallyloom.session import clone_session
from tallyloom.sources.csv_files import read_body_lines, read_numbered_lines
from tallyloom.sources.tables import Table
from tests.building import HEADER, NOON, make_csv_line, make_input_df, upload, write_csv
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def collect_row_ids(sales_df) -> list[str]:
    return sorted(row.row_id for row in sales_df.collect())


def test_load_from_disk_matches_reference_sql(spark, tmp_path, small_dir, warehouse):
    files_sql = "SELECT min(line_no) > 1, list(line_text ORDER BY line_no) FROM csv_lines GROUP BY file_name"
    for file_no, (lacks_first_line, lines) in enumerate(
        run_sql(files_sql, small_dir)[1]
    ):
        write_csv(tmp_path / f"{file_no}.csv", *[""] * lacks_first_line, *lines)
    assert_matches_sql(
        load_csv(spark, str(tmp_path), warehouse.root),
        load_statement("loaded_sales"),
        small_dir,
    )


def test_skips_only_first_physical_line_of_each_file(spark, tmp_path):
    write_csv(tmp_path / "no header.csv", "skipped", "a")
    write_csv(tmp_path / "blank first.csv", "", "b")
    write_csv(
        tmp_path / "deeper" / "windows.csv", "\ufeff" + HEADER, "c\rd", ending="\r\n"
    )
    write_csv(tmp_path / "empty.csv")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"skipped\ne"))
    assert_same_rows(
        read_body_lines(spark, str(tmp_path)).select("line_text"),
        [("a",), ("b",), ("c\rd",), ("e",)],
    )


def test_preserves_lines_and_line_numbers_across_input_splits(spark, tmp_path):
    lines = [f"line {i}" + "x" * (700 if i % 20 == 1 else i % 7) for i in range(1, 61)]
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, *lines)
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": 256, OPEN_COST_KEY: 0}
    )
    body_df = read_body_lines(small_split_session, str(tmp_path))
    assert body_df.rdd.getNumPartitions() > 10
    assert_same_rows(body_df.select("line_text"), 2 * [(line,) for line in lines[1:]])
    numbered_df = read_numbered_lines(small_split_session, str(tmp_path))
    assert_same_rows(
        numbered_df.select("line_no", "line_text"), 2 * list(enumerate(lines, 1))
    )


def test_skips_first_line_of_each_file_in_single_partition(spark, tmp_path):
    for length in range(12):
        write_csv(
            tmp_path / f"{length}.csv", *(f"line {i}" for i in range(1, length + 1))
        )
    conf = {
        OPEN_COST_KEY: 0,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }
    body_df = read_body_lines(clone_session(spark, conf), str(tmp_path))
    assert body_df.rdd.getNumPartitions() == 1
    assert_same_rows(
        body_df.select("line_text"),
        [(f"line {i}",) for length in range(12) for i in range(2, length + 1)],
    )


def test_reports_hidden_files_ignored_by_spark(spark, tmp_path, warehouse, caplog):
    for name in ("_east.csv", "deeper/.west.csv", "_late/b.csv", "_SUCCESS", "a.csv"):
        input_dir = write_csv(
            tmp_path / "in" / name, HEADER, make_csv_line(row_id=name)
        )
    assert collect_row_ids(load_csv(spark, input_dir, warehouse.root)) == ["a.csv"]
    issues_df = (
        warehouse.table("sales_data_issues")
        .read()
        .selectExpr("substring_index(file_name, '/in/', -1)", "reason")
    )
    assert_same_rows(
        issues_df,
        [(name, "hidden_file") for name in ("_east.csv", "deeper/.west.csv", "_late")],
    )
    assert "3 uploads" in caplog.text
    with pytest.raises(ValueError, match="must be renamed"):
        land_csv(spark, f"{input_dir}/*.csv", warehouse.root)


def test_land_csv_writes_numbered_lines_table(spark, tmp_path, warehouse):
    land_csv(
        spark, write_csv(tmp_path / "in" / "a.csv", HEADER, "", "x"), warehouse.root
    )
    lines_df = warehouse.table("csv_lines").read()
    assert_same_rows(
        lines_df.select("line_no", "line_text"), [(1, HEADER), (2, ""), (3, "x")]
    )


def test_load_appends_unless_batch_is_repeated_or_replace_is_set(
    spark, tmp_path, warehouse
):
    input_dir = write_csv(
        tmp_path / "in" / "a.csv",
        HEADER,
        make_csv_line(row_id=1),
        make_csv_line(row_id=2),
    )
    initial_df = load_csv(spark, input_dir, warehouse.root, batch="monday")
    assert initial_df.schema == SALES_DATA
    assert collect_row_ids(
        load_csv(spark, input_dir, warehouse.root, batch="monday")
    ) == ["1", "2"]
    assert collect_row_ids(load_csv(spark, input_dir, warehouse.root)) == [
        "1",
        "1",
        "2",
        "2",
    ]
    assert collect_row_ids(
        load_csv(spark, input_dir, warehouse.root, replace=True)
    ) == ["1", "2"]


def test_load_logs_issues_and_cleans_up_staging_data(
    spark, tmp_path, warehouse, caplog
):
    invalid_line = make_csv_line(row_id=2, sales="n/a")
    input_dir = write_csv(
        tmp_path / "in" / "a.csv",
        HEADER,
        make_csv_line(order_date="soon", ship_date=""),
        invalid_line,
    )
    assert collect_row_ids(load_csv(spark, input_dir, warehouse.root)) == ["1"]
    issues_df = warehouse.table("sales_data_issues").read().drop("file_name")
    assert_same_rows(
        issues_df,
        [
            ("1", False, "unreadable_order_date", "soon"),
            ("2", True, "bad_sales", invalid_line),
        ],
    )
    assert "1 lines dropped and 1 dates unreadable" in caplog.text
    assert not warehouse.table("sales_data").superseded()


def test_load_without_valid_lines_creates_empty_table(spark, tmp_path, warehouse):
    sales_df = load_csv(
        spark, write_csv(tmp_path / "in" / "a.csv", HEADER, "short"), warehouse.root
    )
    assert sales_df.schema == SALES_DATA and sales_df.isEmpty()


def test_new_files_load_exactly_once_when_interrupted_before_recording_them(
    spark, warehouse, monkeypatch
):
    yesterday = NOON - timedelta(1)
    old_lines = upload("old", [HEADER, make_csv_line(row_id=1)], yesterday) + upload(
        "bare", [HEADER], yesterday
    )
    lines_df = make_input_df(
        spark, "csv_lines", old_lines + upload("new", [HEADER, make_csv_line(row_id=2)])
    )
    original_append = Table.append

    def interrupt_files_table_append(table, *args):
        if table.name.endswith("_files"):
            raise KeyboardInterrupt
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", interrupt_files_table_append)
        load_new_files(lines_df, warehouse, uploaded_before=NOON)

    assert_same_rows(
        load_new_files(lines_df, warehouse).select("file_name", "run_no"),
        [("old", 1), ("new", 2)],
    )
    assert_same_rows(
        warehouse.table("sales_by_file_files").read().select("file_name"),
        [("old",), ("bare",), ("new",)],
    )
