"""Deduplicate, upsert and reconcile sales rows from one or more sources."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import money_sum
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.schemas import SALES_COLUMNS
from tallyloom.sources.scratch import Materializer, materialize


def deduplicate_with_counts(sales: DataFrame) -> DataFrame:
    """Return the distinct sales rows, each with its occurrence count in ``copies``."""
    return sales.groupBy(*SALES_COLUMNS).agg(F.count("*").alias("copies"))


def get_latest_versions(sales: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each row id, as ordered by ``version_cols``. Supports streaming.

    Unlike a ranking window, an aggregate reduces an id with many versions before the shuffle.
    """
    other_cols = [
        name for name in sales.columns if name not in ("row_id", *version_cols)
    ]
    latest = sales.groupBy("row_id").agg(
        F.max(F.struct(*version_cols, *other_cols)).alias("newest")
    )
    return latest.select("row_id", "newest.*").select(*sales.columns)


def merge_by_row_id(
    target: DataFrame, changes: DataFrame, matched_ids: DataFrame
) -> DataFrame:
    """Upsert ``changes`` (one row per row id) into the target and label each row with its ``merge_action``.

    ``matched_ids`` holds the materialized row ids present in both. If it is small, no sales rows are shuffled.
    """
    unchanged = skew_aware_join(
        target, matched_ids, ["row_id"], "left_anti", spread_by=SALES_COLUMNS
    )
    upserts = changes.join(
        matched_ids.withColumn("merge_action", F.lit("updated")), "row_id", "left"
    )
    return unchanged.withColumn("merge_action", F.lit("kept")).unionByName(
        upserts.fillna({"merge_action": "inserted"})
    )


def deduplicate_by_source_priority(
    sources: Mapping[str, DataFrame], materializer: Materializer = materialize
) -> DataFrame:
    """Return the distinct rows across sources, taking each row id only from the first source that has it."""
    tagged_sources = (
        rows.withColumn("source_no", F.lit(priority))
        for priority, rows in enumerate(sources.values())
    )
    versions = materializer(reduce(DataFrame.unionByName, tagged_sources).distinct())
    multi_source_ids = (
        versions.groupBy("row_id")
        .agg(
            F.min("source_no").alias("first_source"),
            F.max("source_no").alias("last_source"),
        )
        .filter("first_source < last_source")
    )
    return (
        skew_aware_join(
            versions,
            materializer(multi_source_ids),
            ["row_id"],
            "left",
            spread_by=SALES_COLUMNS,
        )
        .filter("first_source IS NULL OR source_no = first_source")
        .select(
            F.get(F.lit(list(sources)), "source_no").alias("source_name"),
            *SALES_COLUMNS
        )
    )


def reconcile(file_sales: DataFrame, table_sales: DataFrame) -> DataFrame:
    """Compare file and table versions of each row id, returning the match status and sales difference.

    Two aggregations over the union replace a full outer join, which could not split a hot key across tasks.
    """
    compare_cols = [name for name in SALES_COLUMNS if name != "profit_margin"]
    from_files = F.col("from_files")
    file_rows = F.col("in_files")
    table_rows = F.col("in_table")
    status = (
        F.when(F.sum(table_rows) == 0, "only_files")
        .when(F.sum(file_rows) == 0, "only_table")
        .when(F.every((file_rows > 0) & (table_rows > 0)), "same")
        .otherwise("different")
    )
    return (
        file_sales.withColumn("from_files", F.lit(True))
        .unionByName(table_sales.withColumn("from_files", F.lit(False)))
        .groupBy(*compare_cols)
        .agg(
            F.count_if(from_files).alias("in_files"),
            F.count_if(~from_files).alias("in_table"),
        )
        .groupBy("row_id")
        .agg(
            F.sum(file_rows).alias("file_rows"),
            F.sum(table_rows).alias("table_rows"),
            status.alias("status"),
            money_sum(F.col("sales") * (file_rows - table_rows)).alias(
                "sales_difference"
            ),
        )
    )
