"""A warehouse of tables and models stored under one root folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import VALID_NAME, Folder, validate_name
from tallyloom.sources.scratch import create_scratch_folder
from tallyloom.sources.tables import KeyedTable, Table
from tallyloom.sources.versions import StoredModel, VersionLog


class Warehouse:
    """Provides access to tables and models by name. The root defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark).path)

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet. A table stored with a key is a ``KeyedTable``."""
        table = Table(self._folder(name))
        version = table.current()
        return (
            self.keyed_table(name, version.key, version.view) if version.key else table
        )

    def keyed_table(
        self, name: str, key: Sequence[str], view: str | None = None
    ) -> KeyedTable:
        """Return a table whose rows are unique on the key columns."""
        return KeyedTable(self._folder(name), key, view)

    def model(self, name: str) -> StoredModel:
        """Return a handle to a model persisted in Spark ML's native format."""
        return StoredModel(self._folder(name))

    def contents(self) -> list[VersionLog]:
        """List all stored tables and models."""
        names = filter(VALID_NAME.fullmatch, Folder(self.spark, self.root).names())
        return [
            log for name in names if (log := VersionLog(self._folder(name))).exists()
        ]

    def tables(self) -> list[Table]:
        """List all stored tables."""
        return [
            self.table(log.name) for log in self.contents() if log.current().columns
        ]

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.root}/{validate_name(name)}")


def save_table(df: DataFrame, warehouse_root: str | None, name: str) -> DataFrame:
    """Create or replace a warehouse table and read it back."""
    return Warehouse(df.sparkSession, warehouse_root).table(name).replace(df).read()
