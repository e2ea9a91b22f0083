"""Streaming jobs for uploaded CSV files and their lines. Each returns the started query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.cleaning import clean_lines
from tallyloom.operators.reports import monthly_sales
from tallyloom.plans.ingest.load import load_lines
from tallyloom.sources.csv_files import list_hidden_uploads, drop_header_lines
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.feeds import UPLOAD_PATH_KEY
from tallyloom.streaming.sinks import start_upsert_stream, start


def ingest_files(
    file_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming line to ``sales_data`` exactly once, and its issues to ``sales_data_issues``.

    Files that Spark skips because of their names are reported as issues once per query run.
    """
    reported_files = set()

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        hidden_files = set(
            list_hidden_uploads(
                warehouse.spark, file_feed.sparkSession.conf.get(UPLOAD_PATH_KEY)
            )
        )
        load_lines(
            drop_header_lines(batch_df),
            sorted(hidden_files - reported_files),
            warehouse,
            "sales_data",
            batch_name,
        )
        reported_files.update(hidden_files)

    return start(
        file_feed, "append", warehouse.table("sales_data"), write_batch, interval
    )


def keep_monthly_sales(
    lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``live_monthly_sales`` from a stream of numbered lines. Late data can update any month."""
    table = warehouse.keyed_table("live_monthly_sales", ["year", "month"])
    return start_upsert_stream(monthly_sales(clean_lines(lines)), table, interval)
