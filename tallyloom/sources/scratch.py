"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.folders import Folder, TemporaryFolder

# Evaluates a DataFrame once into a scratch table and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(Folder(spark, tempfile.gettempdir()), "tallyloom-")
        .until_exit()
        .path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty shared folder that is deleted on application exit."""
    return TemporaryFolder(
        Folder(spark, get_checkpoint_root(spark)), "tallyloom-"
    ).until_exit()


def _write_and_read_back(rows: DataFrame, folder: Folder) -> DataFrame:
    folder.write_parquet(rows.write)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, safely truncating its lineage.

    The table is retained until the application exits, so a job's result can depend on it.
    """
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession) / "rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    table_ids = count()
    with TemporaryFolder(
        Folder(spark, get_checkpoint_root(spark)), "tallyloom-"
    ) as folder:
        yield lambda rows: _write_and_read_back(
            rows, folder / f"rows-{next(table_ids)}"
        )


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the total size of the folders that a DataFrame, such as a materialized one, reads from."""
    folders = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    return sum(Folder(df.sparkSession, path).size() for path in folders)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame on the executors for the actions in a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
