"""Parse and clean uploaded CSV files and append them to the warehouse's sales table."""

import logging
from collections.abc import Sequence
from datetime import datetime
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.audit import build_load_issues
from tallyloom.operators.cleaning import select_valid_sales, check_lines, clean_lines
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.schemas import DATE_FIELDS, SALES_COLUMNS
from tallyloom.session import setting
from tallyloom.sources.csv_files import (
    list_hidden_uploads,
    read_body_lines,
    read_numbered_lines,
)
from tallyloom.sources.inputs import repartition_for_parsing
from tallyloom.sources.scratch import materialize, scratch_tables
from tallyloom.sources.tables import StagedRows
from tallyloom.sources.warehouse import Warehouse, save_table

logger = logging.getLogger(__name__)


def load_csv(
    spark: SparkSession,
    input_path: str,
    warehouse: str,
    table: str = "sales_data",
    batch: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Append the sales in the CSV files at ``input_path`` to a table, and return the whole table.

    The table is created if it does not exist. Rejected lines and unparseable dates are logged to
    ``<table>_issues``, along with hidden files (names starting with ``_`` or ``.``), which Spark cannot read.
    Reloading the same files duplicates their rows unless both loads use the same ``batch``.
    Set ``replace`` to overwrite the table instead of appending.
    """
    target_warehouse = Warehouse(spark, warehouse)
    lines = read_body_lines(spark, input_path)
    hidden_files = list_hidden_uploads(spark, input_path)
    load_lines(
        lines, hidden_files, target_warehouse, table, batch or uuid4().hex, replace
    )
    return target_warehouse.table(table).read()


def prepare_load_rows(lines: DataFrame, batch: str) -> DataFrame:
    """Validate lines and tag valid rows with ``batch``, keeping only the raw text needed for the issue log."""
    unparseable_dates = (
        F.when(F.isnull(name), F.col(f"{name}_text")).alias(f"{name}_text")
        for name in DATE_FIELDS
    )
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text")
    batch_column = F.when(F.isnull("reason"), batch).alias("batch")
    return check_lines(lines).select(
        *SALES_COLUMNS,
        "file_name",
        "reason",
        rejected_text,
        *unparseable_dates,
        batch_column,
    )


def _add_hidden_file_issues(
    issues: DataFrame, hidden_files: Sequence[str]
) -> DataFrame:
    if not hidden_files:
        return issues
    logger.warning(
        "%d uploads, such as %s, must be renamed before they can be loaded",
        len(hidden_files),
        hidden_files[0],
    )
    files = issues.sparkSession.createDataFrame(
        pa.table({"file_name": hidden_files})
    ).coalesce(1)
    hidden_file_issues = files.selectExpr(
        "file_name", "true AS dropped", "'hidden_file' AS reason"
    )
    return issues.unionByName(hidden_file_issues, allowMissingColumns=True)


def load_lines(
    lines: DataFrame,
    hidden_files: Sequence[str],
    warehouse: Warehouse,
    table: str,
    batch: str,
    replace: bool = False,
) -> None:
    """Parse and stage the lines in a single scan, then commit the issues first and the sales rows last."""
    sales_table = warehouse.table(table)
    issues_table = warehouse.table(f"{table}_issues")
    if sales_table.has_batch(batch):
        return
    validated_df = prepare_load_rows(lines, batch)
    # Concurrent writers let each task keep files open for both valid and rejected rows, avoiding a sort.
    with sales_table.draft() as staging, setting(
        validated_df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 3
    ):
        staging.write_parquet(validated_df.write.partitionBy("batch"))
        staged_df = warehouse.spark.read.schema(validated_df.schema).parquet(
            *staging.paths(".")
        )
        issues_table.append(
            _add_hidden_file_issues(build_load_issues(staged_df), hidden_files), batch
        )
    commit = sales_table.replace if replace else sales_table.append
    commit(StagedRows(staging, select_valid_sales(staged_df).dtypes), batch)

    line_issues = issues_table.read_batch(batch).filter("reason != 'hidden_file'")
    counts = line_issues.selectExpr(
        "count_if(dropped)", "count_if(NOT dropped)"
    ).first()
    if any(counts):
        logger.warning(
            "%d lines dropped and %d dates unreadable; see %s",
            *counts,
            issues_table.folder.path,
        )


def land_csv(spark: SparkSession, input_path: str, warehouse: str) -> DataFrame:
    """Save the raw CSV lines with their line numbers to the ``csv_lines`` table for auditing and repair.

    Audits must cover every file, so hidden files (names starting with ``_`` or ``.``) raise ``ValueError``.
    """
    if hidden_files := list_hidden_uploads(spark, input_path):
        raise ValueError(
            f"{len(hidden_files)} uploads, such as {hidden_files[0]}, must be renamed before they can be read"
        )
    with scratch_tables(spark) as materializer:
        return save_table(
            read_numbered_lines(spark, input_path, materializer), warehouse, "csv_lines"
        )


def load_new_files(
    lines: DataFrame,
    warehouse: Warehouse,
    table: str = "sales_by_file",
    uploaded_before: datetime | None = None,
) -> DataFrame:
    """Incrementally load the unprocessed files in ``lines``, and return the whole table.

    Files that arrived at or after ``uploaded_before`` are deferred to a later run. Each run appends its
    rows and then logs the processed files in ``<table>_files``. If it fails between the two writes, the
    next run backfills the log from the stored rows before looking for new files.
    """
    sales_table = warehouse.table(table)
    file_log = warehouse.table(f"{table}_files")
    for batch in sorted(
        sales_table.current().applied.keys() - file_log.current().applied
    ):
        file_log.append(
            sales_table.read_batch(batch).select("file_name", "run_no").distinct(),
            batch,
        )
    run_no = len(file_log.current().applied) + 1

    candidate_files = lines.groupBy("file_name").agg(
        F.min("uploaded_at").alias("arrived_at")
    )
    if uploaded_before is not None:
        candidate_files = candidate_files.filter(F.col("arrived_at") < uploaded_before)
    if file_log.exists():
        candidate_files = candidate_files.join(
            file_log.read(), "file_name", "left_anti"
        )
    new_files = materialize(
        candidate_files.select("file_name", F.lit(run_no).alias("run_no"))
    )

    if not sales_table.exists() or not new_files.isEmpty():
        batch = f"run-{run_no:08d}-{uuid4().hex}"
        new_lines = skew_aware_join(
            repartition_for_parsing(lines),
            new_files,
            ["file_name"],
            "inner",
            spread_by=["line_no"],
        )
        sales_table.append(
            clean_lines(new_lines, "file_name", "line_no", "run_no"), batch
        )
        file_log.append(new_files, batch)
    return sales_table.read()
