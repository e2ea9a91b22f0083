"""Column expressions for documents, and helpers for applying an operator's keep/drop decisions."""

from contextlib import AbstractContextManager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.session import setting
from tallyloom.sources.scratch import materialize


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to 4 MB for actions in a ``with`` block. Both the JVM and Python retain a batch's buffers."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager:
    """Within a ``with`` block, let Spark clean up each action's shuffle files as soon as the action completes."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def clean_text() -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash. Collisions are negligible among a trillion distinct values unless deliberately crafted."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def row_key() -> Column:
    """Return a join key that identifies a document without shuffling its text, even if its id is null or duplicated."""
    return F.struct(
        F.xxhash64(doc_id()).alias("id"), fingerprint(clean_text()).alias("text")
    ).alias("row_key")


def join_on_row_key(documents: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents, each wrapped in a ``row`` struct, to a materialized table with one row per ``row_key``.

    The texts are read once, and are shuffled only if the lookup table is too large to broadcast.
    """
    keyed = documents.select(
        F.struct("*").alias("row"), row_key(), F.spark_partition_id().alias("task")
    )
    return skew_aware_join(
        keyed, lookup, ["row_key"], how, spread_by=["task"], crowded_by=["row_key.id"]
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked as kept, with all their columns.

    ``decisions`` has one ``row_key`` and ``kept`` flag per document. If several rows have the same id and text and
    only one is marked as kept, an arbitrary one is returned.
    """
    by_key = decisions.groupBy("row_key").agg(
        F.bool_and("kept").alias("all"), F.bool_or("kept").alias("one")
    )
    keys_with_drops = materialize(by_key.filter(~F.col("all")).drop("all"))
    joined = join_on_row_key(documents, keys_with_drops, "left")
    kept_documents = joined.filter(F.col("one").isNull())
    if not keys_with_drops.filter("one").isEmpty():
        kept_documents = kept_documents.unionByName(
            joined.filter("one").dropDuplicates(["row_key"])
        )
    return kept_documents.select("row.*")
