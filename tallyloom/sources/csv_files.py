"""Read uploaded CSV files as physical lines. Small files share a task, and large files are split across tasks.

Spark's CSV reader treats a file's first *non-blank* line as the header and silently drops blank
lines, so the files are read as text. The text reader provides no line numbers, but it does expose
each line's file and split, and a task reads each of its splits in full and in order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.session import LISTING_PARALLELISM_KEY, setting
from tallyloom.sources.folders import Folder
from tallyloom.sources.scratch import Materializer, materialize

# Only LF terminates a line. A CR directly before it is stripped; any other CR is kept as data.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _scan(spark: SparkSession, path: str) -> DataFrame:
    with setting(spark, LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism):
        return spark.read.options(**TEXT_OPTIONS).text(path)


def list_hidden_uploads(spark: SparkSession, path: str) -> list[str]:
    """List the files and folders under ``path`` that Spark skips because their names start with ``_`` or ``.``.

    Checksum files and ``_SUCCESS`` markers are excluded, since they are not uploads.
    """
    return [
        entry
        for entry in Folder(spark, path).hidden_paths()
        if not entry.endswith((".crc", "/_SUCCESS"))
    ]


def select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    """Select each line of a text scan or stream with its file path, upload time and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS uploaded_at",
        "_metadata.file_block_start AS split_start",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def _line_number_in_split() -> Column:
    """Return each line's 1-based position in its split. Apply to ``select_lines_with_metadata`` before any shuffle.

    No built-in function can access the previous row without a shuffle. The UDF receives one hash per line, no text.
    """

    def number_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, last_line_number = None, 0
        for batch in batches:
            split_ids = batch.to_numpy()
            indices = np.arange(len(batch))
            is_split_start = np.append(
                split_ids[0] != last_split_id, split_ids[1:] != split_ids[:-1]
            )
            line_numbers = (
                1
                + indices
                - np.maximum.accumulate(
                    np.where(is_split_start, indices, -last_line_number)
                )
            )
            last_split_id = split_ids[-1]
            last_line_number = line_numbers[-1]
            yield pa.array(line_numbers)

    return F.arrow_udf(number_lines, "long").asNondeterministic()(
        F.xxhash64("file_name", "split_start")
    )


def drop_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop each file's first line from ``select_lines_with_metadata`` output, keeping ``file_name`` and ``line_text``."""
    numbered_df = lines_df.withColumn("place", _line_number_in_split())
    return numbered_df.filter("split_start > 0 OR place > 1").select(
        "file_name", "line_text"
    )


def read_body_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-header lines of a file, or of all files under a folder, in one pass without a shuffle."""
    return drop_header_lines(select_lines_with_metadata(_scan(spark, path)))


def read_numbered_lines(
    spark: SparkSession, path: str, materializer: Materializer = materialize
) -> DataFrame:
    """Read all lines of the files into the ``csv_lines`` schema expected by the audits and repairs.

    The lines are materialized before being counted per split, because a second scan might split the files differently.
    """
    lines_before = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - F.col("count")
    numbered_df = materializer(
        select_lines_with_metadata(_scan(spark, path)).withColumn(
            "place", _line_number_in_split()
        )
    )
    offsets_df = (
        numbered_df.groupBy("file_name", "split_start")
        .count()
        .withColumn("lines_before", lines_before)
    )
    return numbered_df.join(
        offsets_df.filter("split_start > 0"), ["file_name", "split_start"], "left"
    ).selectExpr(
        "file_name",
        "coalesce(lines_before, 0) + place AS line_no",
        "uploaded_at",
        "line_text",
    )
