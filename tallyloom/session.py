"""Spark session setup and job-scoped configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Unless this is lowered, Spark launches one task per folder when listing many folders.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def session_builder(app_name: str = "tallyloom") -> SparkSession.Builder:
    """Return a session builder with the library's defaults. Master and resources are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Streams and file loads run in cloned sessions, which should reuse this session's generated code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # A single micro-batch or model fit can exceed Spark's default codegen cache size of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone the session with config overrides, for lazy plans and streams that depend on them."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value for the actions inside a ``with`` block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
