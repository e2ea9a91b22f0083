"""Streaming sources for CSV files, numbered lines and queue messages that land in a folder.

The line and message jobs accept any streaming DataFrame with the same columns, such as one read
from Kafka. The number of state partitions is fixed when a job first starts: ``state_partitions``
if given, otherwise the session's shuffle partition count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyloom.schemas import CSV_LINES, SALE_MESSAGES
from tallyloom.session import clone_session
from tallyloom.sources.csv_files import TEXT_OPTIONS, select_lines_with_metadata

FILES_PER_BATCH = 1000

# Session config key that holds a file feed's input path.
UPLOAD_PATH_KEY = "tallyloom.upload.path"

# Duplicates and corrections must be detected however late they arrive, so message state cannot
# expire. RocksDB keeps it on disk instead of the heap, and each batch uploads only its changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _build_stream_reader(
    session: SparkSession, files_per_batch: int, state_partitions: int | None
) -> DataStreamReader:
    if state_partitions:
        session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    # By default Spark ignores a new file whose timestamp is a week older than the newest it has seen.
    return session.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def file_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream the lines of CSV files that land under ``path``. Each file must be complete when it appears."""
    reader = _build_stream_reader(
        clone_session(spark, {UPLOAD_PATH_KEY: path}), files_per_batch, state_partitions
    )
    return select_lines_with_metadata(reader.options(**TEXT_OPTIONS).text(path))


def line_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream numbered lines with the ``csv_lines`` schema from Parquet files that land in ``path``."""
    return (
        _build_stream_reader(
            clone_session(spark, {}), files_per_batch, state_partitions
        )
        .schema(CSV_LINES)
        .parquet(path)
    )


def message_feed(
    spark: SparkSession,
    path: str,
    files_per_batch: int = FILES_PER_BATCH,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream queue message deliveries from Parquet files that land in ``path``."""
    session = clone_session(spark, _ROCKSDB_STATE_CONFIG)
    return (
        _build_stream_reader(session, files_per_batch, state_partitions)
        .schema(SALE_MESSAGES)
        .parquet(path)
    )
