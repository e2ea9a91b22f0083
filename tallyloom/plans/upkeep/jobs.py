"""Jobs that update or validate the stored sales data.

They never write to the tables in ``data_dir`` unless it is also the warehouse. If the warehouse has
no sales table, it is first initialized with a copy of the input table.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import history, merging, quality, star_schema
from tallyloom.operators.cleaning import (
    clean_lines,
    clean_payloads,
    conform_order_lines,
)
from tallyloom.plans.upkeep.batches import add_to_monthly_state, add_to_partitions
from tallyloom.plans.upkeep.rewrites import compact_partitions, merge_into
from tallyloom.sources.inputs import read_lines, read_table, get_or_create_sales_table
from tallyloom.sources.scratch import scratch_tables
from tallyloom.sources.tables import TARGET_FILE_BYTES
from tallyloom.sources.warehouse import Warehouse, save_table

_UPLOAD_ORDER = ("uploaded_at", "file_name", "line_no")


def _read_uploads(
    spark: SparkSession, data_dir: str, before: datetime | None
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "csv_lines")
    return (
        lines_df if before is None else lines_df.filter(F.col("uploaded_at") < before)
    )


def dedupe_sales_data(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Remove exact duplicates from the sales table, recording each row's original count in ``copies``."""
    table = get_or_create_sales_table(spark, data_dir, warehouse)
    return table.rewrite(
        merging.deduplicate_with_counts(table.read()), notes=["copies"]
    ).read("copies")


def upsert_sales_data(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert uploaded lines into the sales table, replacing all rows for a ``row_id`` with its latest upload."""
    changes_df = merging.get_latest_versions(
        clean_lines(read_lines(spark, data_dir), *_UPLOAD_ORDER), _UPLOAD_ORDER
    )
    return merge_into(get_or_create_sales_table(spark, data_dir, warehouse), changes_df)


def partition_late_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    uploaded_before: datetime | None = None,
) -> DataFrame:
    """Append pending uploads to the date-partitioned table, writing only to the affected partitions.

    A missing table is first built from the sales table. Uploads from ``uploaded_before`` on are left for a later run.
    """
    table = Warehouse(spark, warehouse).table("sales_data_partitioned")
    sales_df = read_table(spark, data_dir, "sales_data")
    lines_df = _read_uploads(spark, data_dir, uploaded_before)
    return add_to_partitions(table, sales_df, lines_df)


def compact_sales_table(
    spark: SparkSession, warehouse: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files of the date-partitioned table and return per-partition statistics.

    Afterwards, ``list_superseded_folders`` lists the replaced files for deletion.
    """
    return compact_partitions(
        Warehouse(spark, warehouse).table("sales_data_partitioned"), file_bytes
    )


def monthly_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    uploaded_before: datetime | None = None,
) -> DataFrame:
    """Merge pending uploads into the stored monthly aggregates and return the monthly metrics.

    Missing state is first built from the sales table. Uploads from ``uploaded_before`` on are left for a later run.
    """
    state_table = Warehouse(spark, warehouse).table("monthly_sales_state")
    sales_df = read_table(spark, data_dir, "sales_data")
    lines_df = _read_uploads(spark, data_dir, uploaded_before)
    return add_to_monthly_state(state_table, sales_df, lines_df)


def sales_line_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history table: every version of each uploaded line, with its validity interval."""
    with scratch_tables(spark) as materializer:
        history_df = history.build_line_history(
            clean_lines(read_lines(spark, data_dir), *_UPLOAD_ORDER), materializer
        )
        return save_table(history_df, warehouse, "sales_line_history")


def sales_star_schema(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild and validate ``customers``, ``products``, ``places`` and ``sales_facts``, and return them joined."""
    target_warehouse = Warehouse(spark, warehouse)
    lines_df = read_table(spark, data_dir, "order_lines")
    dimension_dfs = {}
    for dimension in star_schema.DIMENSIONS:
        table = target_warehouse.table(f"{dimension.name}s")
        dimension_dfs[dimension] = table.replace(
            dimension.members(lines_df, table.read() if table.exists() else None)
        ).read()
    with scratch_tables(spark) as materializer:
        facts_df = save_table(
            star_schema.sales_facts(lines_df, dimension_dfs, materializer),
            target_warehouse.root,
            "sales_facts",
        )
    star_schema.check_referential_integrity(facts_df, dimension_dfs)
    return star_schema.join_dimensions(facts_df, dimension_dfs)


def multi_source_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild a combined sales table from CSV files, the order system extract and messages, in that priority order."""
    sources = {
        "csv_lines": clean_lines(read_lines(spark, data_dir)),
        "order_lines": conform_order_lines(read_table(spark, data_dir, "order_lines")),
        "sale_messages": clean_payloads(read_table(spark, data_dir, "sale_messages")),
    }
    with scratch_tables(spark) as materializer:
        return save_table(
            merging.deduplicate_by_source_priority(sources, materializer),
            warehouse,
            "sales_all_sources",
        )


def reconcile_files_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the uploaded files with the sales table by ``row_id``."""
    return merging.reconcile(
        clean_lines(read_lines(spark, data_dir)),
        read_table(spark, data_dir, "sales_data"),
    )


def sales_data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of the sales table fail each quality check."""
    return quality.run_quality_checks(read_table(spark, data_dir, "sales_data"))
