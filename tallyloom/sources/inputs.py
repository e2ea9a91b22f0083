"""Readers for job input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schemas import INPUT_TABLES
from tallyloom.sources.tables import Table
from tallyloom.sources.warehouse import Warehouse


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``, which is either a warehouse or a folder containing ``<name>.parquet``."""
    table = Warehouse(spark, data_dir).table(name)
    if table.exists():
        return table.read()
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan would leave most cores idle.

    Spark sizes scan partitions by compressed bytes, which is a poor estimate of the cost of parsing text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the uploaded files, repartitioned for parsing if needed."""
    return repartition_for_parsing(read_table(spark, data_dir, "csv_lines"))


def get_or_create_sales_table(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> Table:
    """Return the warehouse's sales table, creating it as a copy of the input table if it does not exist."""
    table = Warehouse(spark, warehouse).table("sales_data")
    return (
        table
        if table.exists()
        else table.replace(read_table(spark, data_dir, "sales_data"))
    )
