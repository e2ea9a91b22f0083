"""Jobs that modify stored tables are idempotent."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tallyloom.plans.reports.jobs import sales_data_partitioned
from tallyloom.plans.upkeep import jobs
from tallyloom.sources.versions import VersionLog
from tests.building import (
    HEADER,
    make_csv_line,
    make_input_df,
    copy_current_versions,
    make_sale,
    upload,
    write_tables,
)
from tests.comparing import assert_same_rows

SALES = [
    make_sale(row_id="1"),
    make_sale(row_id="1"),
    make_sale(row_id="2"),
    make_sale(row_id="2"),
    make_sale(row_id="2", sales=5.0),
]
SPRING = datetime(2024, 3, 1, tzinfo=UTC)
WINTER = datetime(2024, 12, 1, tzinfo=UTC)
LINES = [
    *upload(
        "z",
        [HEADER, make_csv_line(row_id=2, sales=10), make_csv_line(row_id=3, sales=20)],
        SPRING,
    ),
    *upload(
        "a",
        [
            HEADER,
            make_csv_line(row_id=2, sales=30),
            make_csv_line(row_id=3, sales="n/a"),
        ],
        WINTER,
    ),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path / "tables", sales_data=SALES, csv_lines=LINES)


def test_deduplication_is_idempotent_and_allows_later_appends(
    spark, data_dir, warehouse
):
    assert sorted(
        row.copies
        for row in jobs.dedupe_sales_data(spark, data_dir, warehouse.root).collect()
    ) == [1, 2, 2]
    assert [
        row.copies
        for row in jobs.dedupe_sales_data(spark, data_dir, warehouse.root).collect()
    ] == [1, 1, 1]
    assert (
        warehouse.table("sales_data")
        .append(make_input_df(spark, "sales_data", SALES))
        .read()
        .count()
        == 8
    )


def test_upsert_applies_latest_valid_record_and_is_idempotent(
    spark, data_dir, warehouse
):
    merged_df = jobs.upsert_sales_data(spark, data_dir, warehouse.root)
    expected = [
        ("1", 100.0, "kept"),
        ("1", 100.0, "kept"),
        ("2", 30.0, "updated"),
        ("3", 20.0, "inserted"),
    ]
    assert_same_rows(merged_df.select("row_id", "sales", "merge_action"), expected)
    rerun_df = jobs.upsert_sales_data(spark, data_dir, warehouse.root)
    assert_same_rows(rerun_df.drop("merge_action"), merged_df.drop("merge_action"))


def test_reprocessing_late_batch_adds_no_duplicates(spark, data_dir, warehouse):
    jobs.partition_late_refresh(spark, data_dir, warehouse.root, WINTER)
    for expected in [(7, 1, 8, 465.0), (8, 0, 8, 465.0)]:
        assert_same_rows(
            jobs.partition_late_refresh(spark, data_dir, warehouse.root).drop(
                "order_date"
            ),
            [expected],
        )


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (jobs.monthly_sales_incremental, "line_count"),
        (jobs.partition_late_refresh, "rows_after"),
    ],
)
def test_uploads_are_applied_once_across_reruns_cutoffs_version_expiry_and_new_uploads(
    spark, data_dir, warehouse, tmp_path, job, count
):
    def run_job(root: str, month: int | None = None) -> tuple:
        cutoff = month and datetime(2024, month, 1, tzinfo=UTC)
        return tuple(
            job(spark, data_dir, root, cutoff).select("total_sales", count).first()
        )

    assert [run_job(warehouse.root, month) for month in (3, 7, 10)] == [
        (405.0, 5),
        (435.0, 7),
        (435.0, 7),
    ]
    assert [run_job(warehouse.root, month) for month in (None, None, 7)] == [
        (465.0, 8)
    ] * 3
    snapshot_root = copy_current_versions(warehouse, tmp_path).root
    assert run_job(snapshot_root) == (465.0, 8)
    new_upload = upload(
        "new", [HEADER, make_csv_line(sales=35)], datetime(2024, 12, 2, tzinfo=UTC)
    )
    write_tables(Path(data_dir), sales_data=SALES, csv_lines=LINES + new_upload)
    assert run_job(snapshot_root) == (500.0, 9)


def test_refresh_backfills_uploads_after_table_is_built_or_rebuilt(
    spark, data_dir, warehouse
):
    for _ in range(2):
        sales_data_partitioned(spark, data_dir, warehouse.root)
        partition_stats_df = jobs.partition_late_refresh(
            spark, data_dir, warehouse.root
        )
        assert_same_rows(partition_stats_df.drop("order_date"), [(5, 3, 8, 465.0)])


def test_compaction_leaves_one_file_per_partition_and_preserves_applied_uploads(
    spark, tmp_path, warehouse
):
    data_dir = write_tables(
        tmp_path / "tables",
        sales_data=[*SALES, make_sale(order_date=None)],
        csv_lines=LINES,
    )
    for cutoff in (datetime(2024, 7, 1, tzinfo=UTC), None):
        jobs.partition_late_refresh(spark, data_dir, warehouse.root, cutoff)
    for files_before in (3, 1):
        expected = [
            (date(2024, 1, 15), 8, 465.0, files_before, 1),
            (None, 1, 100.0, 1, 1),
        ]
        assert_same_rows(jobs.compact_sales_table(spark, warehouse.root), expected)
    snapshot_root = copy_current_versions(warehouse, tmp_path).root
    assert len(list(Path(snapshot_root).rglob("*.parquet"))) == 2
    assert_same_rows(
        jobs.partition_late_refresh(spark, data_dir, snapshot_root).select(
            "rows_after"
        ),
        [(8,), (1,)],
    )


def test_upsert_rewrites_only_affected_file_and_is_atomic(
    spark, tmp_path, warehouse, monkeypatch
):
    table = warehouse.table("sales_data")
    table.replace(
        make_input_df(
            spark, "sales_data", [make_sale(row_id=str(i)) for i in range(40)]
        ).repartition(4)
    )
    original_files = table.file_sizes().keys()
    data_dir = write_tables(
        tmp_path / "tables",
        csv_lines=upload("a", [HEADER, make_csv_line(row_id=7, sales=1)]),
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionLog, "publish")
        jobs.upsert_sales_data(spark, data_dir, warehouse.root)
    assert table.file_sizes().keys() == original_files

    merged_df = jobs.upsert_sales_data(spark, data_dir, warehouse.root).select(
        "row_id", "sales", "merge_action"
    )
    assert_same_rows(
        merged_df,
        [
            ("7", 1.0, "updated"),
            *((str(i), 100.0, "kept") for i in range(40) if i != 7),
        ],
    )
    assert len(original_files & table.file_sizes().keys()) == 3
    assert_same_rows(spark.sql(table.select_statement()), table.read())
