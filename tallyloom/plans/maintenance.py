"""Warehouse query and maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import TARGET_FILE_BYTES
from tallyloom.sources.warehouse import Warehouse


def query_warehouse(spark: SparkSession, warehouse: str, sql: str) -> DataFrame:
    """Register each warehouse table as a temporary view of the same name, then run a Spark SQL query."""
    for table in Warehouse(spark, warehouse).tables():
        table.read().createOrReplaceTempView(f"`{table.name}`")
    return spark.sql(sql)


def publish_to_catalog(
    spark: SparkSession, warehouse: str, database: str = "retail"
) -> DataFrame:
    """Create a view for each table in a Spark catalog database, for dashboards and other SQL clients.

    No data is copied. Each view is pinned to the table version at publish time, so republish after
    a successful run. This keeps clients from seeing partial results from a failed run.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])
    for table in Warehouse(spark, warehouse).tables():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.`{table.name}` AS {table.select_statement()}"
        )
    return (
        spark.sql("SHOW VIEWS IN IDENTIFIER(?)", [database])
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def compact_table(
    spark: SparkSession, warehouse: str, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files or change files from appends and streaming writes, and return the unchanged rows."""
    return Warehouse(spark, warehouse).table(table).compact(file_bytes).read()


def list_superseded_folders(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the warehouse's old versions, replaced files and orphaned writes, for a retention policy to expire.

    Future jobs do not need these paths, but reads and writes in progress at listing time may still use them.
    """
    folders = [
        (dataset.name, path)
        for dataset in Warehouse(spark, warehouse).contents()
        for path in dataset.superseded()
    ]
    return spark.createDataFrame(folders, "name string, path string")
