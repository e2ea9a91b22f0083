"""SCD Type 2 history of order lines, with a validity interval for each version.

Changes to a row ID are first detected within blocks of a single upload. The window over the row ID then processes
only one summary row per block, which avoids skew from sending all lines of a frequently updated ID to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.large_groups import line_block_id
from tallyloom.schemas import SALES_COLUMNS
from tallyloom.sources.scratch import Materializer, materialize

_BLOCK_KEYS = ["row_id", "uploaded_at", "file_name", "block"]


def _summarize_blocks(changes: DataFrame) -> DataFrame:
    """Compute each block's version range, next change time and whether it ``continues`` the previous version."""
    asc_window = Window.partitionBy("row_id").orderBy(*_BLOCK_KEYS[1:])
    desc_window = Window.partitionBy("row_id").orderBy(*map(F.desc, _BLOCK_KEYS[1:]))
    changed_at = F.when(F.col("new_versions") > 0, F.col("uploaded_at"))
    return (
        changes.groupBy(*_BLOCK_KEYS)
        .agg(
            F.min_by("values", "line_no").alias("first"),
            F.max_by("values", "line_no").alias("last"),
            F.count("*").alias("starts"),
        )
        .withColumn(
            "continues",
            F.col("first").eqNullSafe(F.lag("last").over(asc_window)).cast("int"),
        )
        .withColumn("new_versions", F.col("starts") - F.col("continues"))
        .select(
            *_BLOCK_KEYS,
            "starts",
            "continues",
            F.sum("new_versions").over(asc_window).alias("last_version"),
            F.min(changed_at)
            .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("next_change"),
        )
    )


def build_line_history(
    lines: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Build one row per version from sales rows, sequenced by ``uploaded_at``, ``file_name`` and ``line_no``.

    A line starts a new version if it differs from the previous line for its row ID, even if it reverts to earlier
    values. Each version is valid from its upload time until the next version's. ``valid_to`` is null for the current one.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    changes = materializer(
        lines.select(
            *_BLOCK_KEYS[:-1],
            line_block_id(),
            "line_no",
            F.struct(*SALES_COLUMNS[1:]).alias("values"),
        )
        .withColumn(
            "repeats", F.col("values").eqNullSafe(F.lag("values").over(block_window))
        )
        .filter("NOT repeats")
        .withColumn("place", F.row_number().over(block_window))
    )
    return (
        changes.join(_summarize_blocks(changes), _BLOCK_KEYS)
        .filter("place > continues")
        .selectExpr(
            "row_id",
            "values.*",
            "last_version - starts + place AS version_no",
            "file_name",
            "line_no",
            "uploaded_at AS valid_from",
            "if(place < starts, uploaded_at, next_change) AS valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
