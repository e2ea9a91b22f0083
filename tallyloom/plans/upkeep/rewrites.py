"""Copy-on-write upserts and compaction for sales tables. Only the affected files are rewritten."""

from collections import Counter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import money_sum
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.operators.merging import merge_by_row_id
from tallyloom.schemas import SALES_COLUMNS
from tallyloom.sources.scratch import scratch_tables
from tallyloom.sources.tables import Table


def merge_into(table: Table, changes_df: DataFrame) -> DataFrame:
    """Upsert one row per ``row_id`` into a sales table and return all its rows with their ``merge_action``.

    Only the table's ids are scanned to find matches. The paths of the files containing a changed id are
    collected to the driver, and only those files are rewritten.
    """
    batch = f"merge-{uuid4().hex}"
    with scratch_tables(table.spark) as materializer:
        changes_df = materializer(changes_df.select(*SALES_COLUMNS))
        target_ids_df = table.read("file").select("row_id", "file")
        matched_df = materializer(
            skew_aware_join(
                target_ids_df,
                changes_df.select("row_id"),
                ["row_id"],
                "left_semi",
                ["file"],
            ).distinct()
        )
        affected_files = [
            row.file for row in matched_df.select("file").distinct().collect()
        ]
        merged_df = merge_by_row_id(
            table.read_files(affected_files),
            changes_df,
            matched_df.select("row_id").distinct(),
        )
        table.rewrite(merged_df, batch, notes=["merge_action"], files=affected_files)
    merge_action = F.when(F.col("batch") == batch, F.col("merge_action")).otherwise(
        "kept"
    )
    return (
        table.read("merge_action", "batch")
        .withColumn("merge_action", merge_action)
        .drop("batch")
    )


def compact_partitions(table: Table, file_bytes: int) -> DataFrame:
    """Compact a date-partitioned table and report each partition's row count, total sales and file counts."""
    file_counts = Counter(file.split("/")[-2] for file in table.file_sizes())
    counts_table = pa.table(
        {
            "folder": pa.array(file_counts, pa.string()),
            "files": pa.array(file_counts.values(), pa.int64()),
        }
    )
    files_before_df = table.spark.createDataFrame(counts_table).selectExpr(
        "try_cast(substring_index(folder, '=', -1) AS date) AS order_date",
        "files AS files_before",
    )
    return (
        table.compact(file_bytes)
        .read("file")
        .groupBy("order_date", "file")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .unionByName(files_before_df, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            F.sum("lines").alias("line_count"),
            money_sum("sales").alias("total_sales"),
            F.sum("files_before").alias("files_before"),
            F.count("file").alias("files_after"),
        )
    )
