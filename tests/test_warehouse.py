"""Table writes are atomic, and named batches are idempotent."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyloom.plans import maintenance
from tallyloom.sources.scratch import get_checkpoint_root, scratch_tables
from tallyloom.sources.tables import Table, format_batch_name
from tallyloom.sources.warehouse import Warehouse
from tests.building import (
    make_input_df,
    make_inferred_df,
    copy_current_versions,
    make_sale,
)
from tests.comparing import assert_same_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_replace_can_read_same_table_and_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(2))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "IF(id < 7, id, raise_error('lost')) AS id"
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df, "broken")
    assert ids(table.read()) == [0, 1]
    assert not table.has_batch("broken") and not table.superseded()


def test_named_batch_is_idempotent_even_after_compaction(spark, warehouse):
    table = (
        warehouse.table("numbers")
        .append(spark.range(1), "first")
        .append(spark.range(1, 2), "second")
    )
    table.append(spark.range(5), "second")
    assert ids(table.read_batch("second")) == [1]
    maintenance.compact_table(spark, warehouse.root, "numbers")
    assert ids(table.append(spark.range(5), "first").read()) == [0, 1]
    assert len(table.current().parts) == 1


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(1))
    with pytest.raises(ValueError, match="declared as"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_concurrent_writer_with_stale_version_fails_to_publish(spark, warehouse):
    table = warehouse.table("numbers")
    stale_version = table.current()
    table.replace(spark.range(2))
    with pytest.raises(OSError, match="could not publish"):
        table.publish(stale_version)
    assert ids(table.read()) == [0, 1]


def test_root_path_is_not_treated_as_glob(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "sales [2024] {a,b}")).table("numbers")
    assert ids(table.replace(spark.range(2)).append(spark.range(1)).read()) == [0, 0, 1]


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError, match="not a valid name"):
        warehouse.table(name)


def test_append_preserves_existing_partitions_and_replace_drops_them(spark, warehouse):
    old_rows = [make_sale(order_date=None), make_sale(order_date=date(2020, 1, 1))]
    new_rows = [make_sale(order_date=date(2024, 5, 5))]
    table = warehouse.table("sales").replace(
        make_input_df(spark, "sales_data", old_rows), partition_by=["order_date"]
    )
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in Path(warehouse.root).rglob("*.parquet")
    }
    table.append(make_input_df(spark, "sales_data", new_rows))
    assert_same_rows(
        table.read(), make_input_df(spark, "sales_data", old_rows + new_rows)
    )
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    table.replace(
        make_input_df(spark, "sales_data", new_rows), partition_by=["order_date"]
    )
    assert [Path(file).parent.name for file in table.read().inputFiles()] == [
        "order_date=2024-05-05"
    ]


def test_keyed_table_returns_latest_row_per_key_across_compactions(spark, warehouse):
    table = warehouse.keyed_table("stock", ["item"])
    batches = [
        {"a": 1, "b": 1, "c": 1, None: 1},
        {"a": 2, "b": 0, "c": 0},
        {"b": 3, None: 3},
    ]
    for batch_id, units_by_item in [*enumerate(batches), (0, batches[0])]:
        changes = [
            {"item": item, "units": units, "removed": units == 0}
            for item, units in units_by_item.items()
        ]
        table.upsert(
            make_inferred_df(spark, changes), format_batch_name("batch", batch_id)
        )
        if batch_id == 1:
            table.compact()
    assert_same_rows(table.read(), [("a", 2), ("b", 3), (None, 3)])
    assert len(table.current().parts) == 2


def test_warehouse_supports_sql_and_lists_superseded_folders(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(2))
    first_version_folders = [
        ("numbers", str(path)) for path in Path(table.folder.path).glob("[vw]*")
    ]
    table.replace(spark.range(5))
    assert (
        maintenance.query_warehouse(
            spark, warehouse.root, "SELECT sum(id) FROM numbers"
        ).first()[0]
        == 10
    )
    superseded_df = maintenance.list_superseded_folders(spark, warehouse.root)
    assert len(first_version_folders) == 2
    assert_same_rows(superseded_df, first_version_folders)


def test_catalog_views_are_pinned_until_republished(spark, warehouse):
    sales_df = make_input_df(
        spark, "sales_data", [make_sale(), make_sale(order_date=None)]
    )
    warehouse.table("by_day").replace(sales_df, partition_by=["order_date"])
    stock_table = warehouse.keyed_table("stock", ["id"]).upsert(
        spark.range(2).selectExpr("id", "1 AS units"), "a"
    )
    stock_table.upsert(
        spark.range(2).selectExpr("id", "2 AS units", "id = 0 AS removed"), "b"
    )
    views_df = maintenance.publish_to_catalog(spark, warehouse.root)
    assert_same_rows(views_df, [("retail", "by_day"), ("retail", "stock")])
    warehouse.table("by_day").replace(sales_df.limit(0), partition_by=["order_date"])
    assert_same_rows(spark.table("retail.by_day"), sales_df)
    assert_same_rows(spark.table("retail.stock"), [(1, 2)])
    maintenance.publish_to_catalog(spark, warehouse.root)
    assert (
        spark.table("retail.by_day").isEmpty()
        and spark.table("retail.by_day").dtypes == sales_df.dtypes
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


def test_files_are_not_visible_until_version_is_published(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("numbers").append(spark.range(2)).append(spark.range(2, 4))

    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    for write in (
        table.compact,
        lambda: table.append(spark.range(9), "late"),
        lambda: table.replace(spark.range(9)),
    ):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "publish", raise_interrupt)
            write()
        assert ids(table.read()) == [0, 1, 2, 3]
    assert sum("write=" in path for path in table.superseded()) == 3
    assert ids(table.append(spark.range(1), "late").compact().read()) == [0, 0, 1, 2, 3]


def test_compaction_merges_only_small_files_up_to_target_size_and_is_idempotent(
    spark, warehouse, tmp_path
):
    table = warehouse.table("numbers").append(spark.range(0, 20_000, numPartitions=1))
    (large_file,) = table.file_sizes()
    table.append(spark.range(20_000, 32_000, numPartitions=12))
    target_size = 5 * max(
        size for file, size in table.file_sizes().items() if file != large_file
    )
    compacted_version = table.compact(target_size).current()
    assert len(table.file_sizes()) == 1 + 3 and large_file in table.file_sizes()
    assert table.compact(target_size).current() == compacted_version
    assert ids(
        copy_current_versions(warehouse, tmp_path).table("numbers").read()
    ) == list(range(32_000))


def test_compaction_preserves_concurrent_upserts(spark, warehouse, monkeypatch):
    table = warehouse.keyed_table("stock", ["id"])
    original_write = Table._write

    def upsert_rows(count: int) -> None:
        table.upsert(
            spark.range(count).selectExpr("id", f"{count} AS units"),
            format_batch_name("batch", 9 - count),
        )

    def write_with_concurrent_upsert(*args) -> list[str]:
        monkeypatch.undo()
        upsert_rows(1)
        return original_write(*args)

    upsert_rows(3)
    upsert_rows(2)
    monkeypatch.setattr(Table, "_write", write_with_concurrent_upsert)
    assert_same_rows(table.compact().read(), [(0, 1), (1, 2), (2, 3)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
