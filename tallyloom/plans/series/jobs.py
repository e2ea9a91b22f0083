"""Jobs that build and analyze time series from the order system extract (``order_lines``)."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import series
from tallyloom.sources.inputs import read_table
from tallyloom.sources.warehouse import save_table


def region_category_series(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of gap-filled monthly sales by region and category."""
    monthly = series.region_category_series(read_table(spark, data_dir, "order_lines"))
    return save_table(monthly, warehouse, "region_category_series")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose sales for each region and category into trend, seasonal and residual components."""
    return series.decompose(
        series.region_category_series(read_table(spark, data_dir, "order_lines"))
    )


def series_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the largest level shift in sales for each region and category."""
    return series.detect_level_shifts(
        series.region_category_series(read_table(spark, data_dir, "order_lines"))
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each product's monthly demand."""
    return series.autocorrelation(
        series.product_series(read_table(spark, data_dir, "order_lines"))
    )


def series_spike_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace outliers, such as those caused by promotions or outages, in each category's daily sales."""
    return series.replace_outliers(read_table(spark, data_dir, "order_lines"))
