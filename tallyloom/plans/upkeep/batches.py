"""Incremental, exactly-once loading of uploads into stored tables, without reading their history.

Each table commits a high-water mark, the timestamp of its latest loaded upload, atomically with its rows. The next
batch starts after that mark, so there are no overlaps or gaps regardless of batch boundaries or retries.
Uploads must become visible in ``uploaded_at`` order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import money_sum
from tallyloom.operators.cleaning import clean_lines
from tallyloom.operators.reports import finalize_monthly_state, aggregate_monthly_state
from tallyloom.sources.inputs import repartition_for_parsing
from tallyloom.sources.tables import Table, format_batch_name

_UPLOAD_BATCH_SERIES = "uploads"


@dataclass(frozen=True)
class Batch:
    name: str
    sales: DataFrame


def _get_pending_batch(table: Table, lines_df: DataFrame) -> Batch | None:
    """Return the cleaned sales uploaded after the table's high-water mark, or None if there are no new uploads."""
    high_water_mark = table.current().applied.get(_UPLOAD_BATCH_SERIES)
    if high_water_mark is not None:
        lines_df = lines_df.filter(
            F.col("uploaded_at") > F.timestamp_micros(F.lit(high_water_mark))
        )
    max_uploaded_at = lines_df.select(F.unix_micros(F.max("uploaded_at"))).first()[0]
    if max_uploaded_at is None:
        return None
    lines_df = lines_df.filter(
        F.col("uploaded_at") <= F.timestamp_micros(F.lit(max_uploaded_at))
    )
    return Batch(
        format_batch_name(_UPLOAD_BATCH_SERIES, max_uploaded_at),
        clean_lines(repartition_for_parsing(lines_df)),
    )


def add_to_partitions(
    table: Table, history_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Append pending uploads to a date-partitioned table and report before and after row counts per date.

    If the table does not exist, it is initialized from the sales in ``history_df``.
    """
    if not table.exists():
        table.replace(history_df, partition_by=["order_date"])
    if batch := _get_pending_batch(table, lines_df):
        table.append(batch.sales, batch.name)
    is_added = F.col("batch") == batch.name if batch else F.lit(False)
    return (
        table.read("batch")
        .groupBy("order_date")
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count("*").alias("rows_after"),
            money_sum("sales").alias("total_sales"),
        )
    )


def add_to_monthly_state(
    state_table: Table, history_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Merge pending uploads into the stored monthly aggregates and return the monthly metrics.

    If the state table does not exist, it is initialized by aggregating the sales in ``history_df``.
    """
    if not state_table.exists():
        state_table.replace(aggregate_monthly_state(history_df))
    if batch := _get_pending_batch(state_table, lines_df):
        state_table.rewrite(
            aggregate_monthly_state(batch.sales, state_table.read()), batch.name
        )
    return finalize_monthly_state(state_table.read())
