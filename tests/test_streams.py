"""Streaming results are independent of delivery order and restarts. All messages are synthetic."""

from datetime import date, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyloom.sources.tables import Table
from tallyloom.streaming import feeds, files, messages, sinks
from tests.building import (
    HEADER,
    NOON,
    make_arrow_table,
    make_csv_line,
    make_message,
    upload,
    write_csv,
)
from tests.comparing import assert_same_rows

HOUR = timedelta(hours=1)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that writes rows to the source directory, restarts the job and waits for it to finish."""
    (tmp_path / "queue").mkdir()

    def run_job(
        job, *rows: dict, table: str = "sale_messages", feed=feeds.message_feed
    ) -> None:
        if rows:
            pq.write_table(
                make_arrow_table(table, rows), tmp_path / "queue" / f"{uuid4()}.parquet"
            )
        job(
            feed(spark, str(tmp_path / "queue"), state_partitions=2), warehouse
        ).awaitTermination()

    return run_job


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Return a helper that fails a table's next append after it is published but before the stream commits the batch."""
    original_append = Table.append

    def inject_failure(table_name: str) -> None:
        def append_and_crash(table, *args, **kwargs):
            original_append(table, *args, **kwargs)
            if table.name == table_name:
                monkeypatch.setattr(Table, "append", original_append)
                raise OSError("made-up crash")
            return table

        monkeypatch.setattr(Table, "append", append_and_crash)

    return inject_failure


def test_file_ingestion_is_exactly_once_after_crash(
    spark, tmp_path, warehouse, crash_after_writing
):
    input_dir = write_csv(
        tmp_path / "in" / "a.csv",
        make_csv_line(row_id="skipped"),
        make_csv_line(row_id=1),
        "short",
    )
    crash_after_writing("sales_data")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        files.ingest_files(
            feeds.file_feed(spark, input_dir), warehouse
        ).awaitTermination()
    for file_name in ("b.csv", "same as b.csv"):
        write_csv(
            tmp_path / "in" / file_name,
            make_csv_line(row_id="skipped"),
            make_csv_line(row_id=2),
        )
    files.ingest_files(feeds.file_feed(spark, input_dir), warehouse).awaitTermination()
    assert_same_rows(
        warehouse.table("sales_data").read().select("row_id"), [("1",), ("2",), ("2",)]
    )
    assert_same_rows(
        warehouse.table("sales_data_issues").read().select("reason"), [("short",)]
    )


def test_late_record_updates_monthly_sales(deliver, warehouse):
    for upload_name, order_dates in {
        "first": ["2020-03-01", "2024-12-01"],
        "late": ["2020-03-31", ""],
    }.items():
        lines = upload(
            upload_name,
            [
                HEADER,
                *(make_csv_line(order_date=order_date) for order_date in order_dates),
            ],
        )
        deliver(
            files.keep_monthly_sales, *lines, table="csv_lines", feed=feeds.line_feed
        )
    monthly_df = (
        warehouse.table("live_monthly_sales")
        .read()
        .select("year", "month", "total_sales")
    )
    assert_same_rows(
        monthly_df, [(2020, 3, 200.0), (2024, 12, 100.0), (None, None, 100.0)]
    )


def test_messages_are_accepted_or_rejected_exactly_once_after_crash(
    deliver, warehouse, crash_after_writing
):
    valid_message = make_message(1, make_csv_line())
    invalid_message = make_message(2, None)
    crash_after_writing("rejected_messages")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(messages.ingest_messages, valid_message, valid_message, invalid_message)
    deliver(
        messages.ingest_messages,
        valid_message,
        invalid_message,
        make_message(3, make_csv_line()),
    )
    assert_same_rows(
        warehouse.table("message_sales").read().select("message_id"), [(1,), (3,)]
    )
    assert_same_rows(
        warehouse.table("rejected_messages").read().select("message_id", "reason"),
        [(2, "missing")],
    )


def test_alerts_are_not_duplicated_after_crash(deliver, warehouse, crash_after_writing):
    high_value_message = make_message(1, make_csv_line(sales=200.01, profit=0))
    crash_after_writing("high_value_alerts")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            messages.alert_high_value,
            high_value_message,
            make_message(2, make_csv_line(sales=200)),
        )
    deliver(messages.alert_high_value, high_value_message)
    assert_same_rows(
        warehouse.table("high_value_alerts")
        .read()
        .select("message_id", "profit_status"),
        [(1, "Loss")],
    )


def test_lateness_depends_only_on_message_timestamps(deliver, warehouse):
    on_time = make_message(
        1, make_csv_line(), published_at=NOON + 24 * HOUR, store_id=None
    )
    deliver(messages.keep_hourly_sales, on_time)
    late = make_message(
        2,
        make_csv_line(),
        published_at=NOON + 24 * HOUR + timedelta(microseconds=1),
        store_id=None,
    )
    deliver(
        messages.keep_hourly_sales,
        on_time,
        late,
        make_message(3, make_csv_line(), sold_at=None, store_id=None),
    )
    assert_same_rows(
        warehouse.table("hourly_sales").read(), [(None, NOON, 2, 200.0, 50.0, 1)]
    )


def test_reject_alert_clears_when_rate_drops_to_20_percent(deliver, warehouse):
    deliver(
        messages.keep_reject_rates,
        make_message(1, None),
        make_message(2, "cut"),
        make_message(3, make_csv_line(order_date="soon")),
    )
    assert_same_rows(
        warehouse.table("reject_rates").read(),
        [(1, date(2024, 10, 1), 3, 2, 1, 2 / 3, True)],
    )
    deliver(
        messages.keep_reject_rates,
        make_message(1, None),
        *(make_message(i, make_csv_line()) for i in range(4, 11)),
    )
    assert_same_rows(
        warehouse.table("reject_rates").read(),
        [(1, date(2024, 10, 1), 10, 2, 1, 0.2, False)],
    )


def test_out_of_order_message_does_not_overwrite_newer_version(deliver, warehouse):
    deliver(
        messages.keep_current_sales,
        make_message(5, make_csv_line(sales=5)),
        make_message(4, make_csv_line(sales=4)),
    )
    deliver(
        messages.keep_current_sales,
        make_message(9, make_csv_line(sales=9), published_at=NOON - HOUR),
    )
    assert_same_rows(
        warehouse.table("current_sales").read().select("sales", "message_id"),
        [(5.0, 5)],
    )


def test_correction_moves_line_between_orders_after_crash(
    deliver, warehouse, crash_after_writing
):
    def make_order_message(
        message_id: int, row_id: int, order_id: str, profit: float
    ) -> dict:
        payload = make_csv_line(row_id=row_id, order_id=order_id, profit=profit)
        return make_message(message_id, payload, published_at=NOON + message_id * HOUR)

    deliver(
        messages.keep_order_profitability,
        make_order_message(1, 1, "A", -5),
        make_order_message(2, 2, "A", 20),
        make_order_message(3, 3, "B", 1),
    )
    crash_after_writing("current_orders")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            messages.keep_order_profitability,
            make_order_message(4, 2, "", 7),
            make_order_message(5, 3, "", 2),
        )
    deliver(messages.keep_order_profitability)
    assert_same_rows(
        warehouse.table("current_orders").read(),
        [
            ("A", 1, 100.0, -5.0, NOON + HOUR, "Loss"),
            ("", 2, 200.0, 9.0, NOON + 5 * HOUR, "Profitable"),
        ],
    )


def test_micro_batch_avoids_table_scan_and_outlier_amount_does_not_corrupt_totals(
    deliver, warehouse, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.delattr(Table, "_scan")
        deliver(
            messages.keep_order_profitability,
            make_message(1, make_csv_line(sales="1e30")),
            make_message(2, make_csv_line(row_id=2)),
        )
        deliver(
            messages.keep_order_profitability,
            make_message(3, make_csv_line(sales=0.01)),
            make_message(1, make_csv_line(sales="1e30")),
        )
    assert_same_rows(
        warehouse.table("current_orders").compact().read(),
        [("A", 2, 100.01, 50.0, NOON, "Profitable")],
    )


def test_new_checkpoint_raises_instead_of_dropping_rows(
    deliver, warehouse, monkeypatch
):
    deliver(messages.keep_current_sales, make_message(1, make_csv_line(row_id=1)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="another checkpoint"
    ):
        patch.setattr(sinks, "_PROGRESS", "_elsewhere")
        deliver(messages.keep_current_sales, make_message(2, make_csv_line(row_id=2)))
    deliver(messages.keep_current_sales)
    assert_same_rows(
        warehouse.table("current_sales").read().select("row_id"), [("1",), ("2",)]
    )


def test_stream_reports_hidden_file_once(spark, tmp_path, warehouse):
    for file_name in ("_east.csv", "a.csv", "b.csv"):
        input_dir = write_csv(tmp_path / "in" / file_name, HEADER, make_csv_line())
    files.ingest_files(
        feeds.file_feed(spark, input_dir, files_per_batch=1), warehouse
    ).awaitTermination()
    assert_same_rows(
        warehouse.table("sales_data_issues").read().select("reason"), [("hidden_file",)]
    )
