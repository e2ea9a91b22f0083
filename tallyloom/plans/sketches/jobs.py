"""Approximate aggregation jobs that accept a small, bounded error to avoid shuffling the order lines."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import sketches
from tallyloom.sources.inputs import read_table
from tallyloom.sources.warehouse import save_table


def approx_order_counts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild and save the monthly sketches, then use them to estimate distinct order and customer counts."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "order_lines")
    )
    return sketches.estimate_order_counts(
        save_table(monthly_sketches, warehouse, "monthly_order_sketches")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of line-level sales, profit and margin."""
    return sketches.yearly_quantiles(read_table(spark, data_dir, "sales_data"))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the frequent products in each year's order lines, using ``min_share`` as the support threshold."""
    return sketches.frequent_products(
        read_table(spark, data_dir, "order_lines"), min_share
    )
