"""Joins and windows for skewed keys, such as a backlog file or the walk-in customer.

A join or a window function sends all rows of a key to one task. These helpers split large groups
into buckets, process the buckets in parallel, and combine only one summary row per bucket.
"""

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_columns
from tallyloom.functions.rows import row_number_in_partition
from tallyloom.sources.scratch import materialize, get_table_size_bytes

# Maximum total Parquet file size at which a lookup table is broadcast.
MAX_BROADCAST_BYTES = 10 * 2**20

# Minimum share of all rows for a hot key. The sketch is sized to keep its error below half that share.
HOT_KEY_MIN_SHARE = 0.0005
_SKETCH_COUNTERS = 16_000

# Salt buckets for hot keys are sized so that this many fill an average task.
SALT_BUCKETS_PER_TASK = 16

NUM_TASK_GROUPS = 512

LINES_PER_BLOCK = 65_536
FILE_BLOCK_KEYS = ["file_name", "block"]


def line_block_id() -> Column:
    """Return the ``block`` id that groups consecutive lines. Unique line numbers bound the block size."""
    return F.expr(f"line_no DIV {LINES_PER_BLOCK} AS block")


def with_task_group(rows: DataFrame) -> DataFrame:
    """Add a ``heat`` column that assigns each task to one of ``NUM_TASK_GROUPS`` groups.

    With hundreds of thousands of tasks, even one partial aggregate per task overloads a single reducer.
    Pre-aggregating by task group reduces its input to one partial aggregate per group.
    """
    return rows.withColumn("heat", F.spark_partition_id() % NUM_TASK_GROUPS)


def _salt_bucket_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets per key: proportional to row count for hot keys, otherwise 1."""
    key_hash = F.xxhash64(*keys)
    top_keys_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_SKETCH_COUNTERS}), {ceil(1 / HOT_KEY_MIN_SHARE)})"
    total_rows, key_counts = (
        with_task_group(rows.select(key_hash.alias("key")))
        .groupBy("heat")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {_SKETCH_COUNTERS}) AS sketch"),
        )
        # Use a single group: in a global aggregate, tasks with no sketch would fail in the combine step.
        .groupBy((F.col("heat") >= 0).alias("all"))
        .agg(F.sum("rows"), F.expr(top_keys_sql))
        .drop("all")
        .first()
    ) or (0, [])
    rows_per_bucket = max(
        total_rows
        / SALT_BUCKETS_PER_TASK
        / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        1,
    )
    hot_key_threshold = max(HOT_KEY_MIN_SHARE * total_rows, rows_per_bucket)
    hot_key_buckets = {
        key: ceil(count / rows_per_bucket)
        for key, count in key_counts
        if count > hot_key_threshold
    }
    bucket_map = F.from_json(
        F.lit(json.dumps(hot_key_buckets)), "map<string, int>"
    ).cast("map<long, int>")
    return (
        F.when(key_hash.isin(*hot_key_buckets), bucket_map[key_hash]).otherwise(1)
        if hot_key_buckets
        else F.lit(1)
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    crowded_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a materialized table with few rows per join key.

    A small table is broadcast to avoid a shuffle. Otherwise, hot keys are salted with a hash of the
    ``spread_by`` columns, which, unlike a random salt, is deterministic across task retries.
    ``crowded_by`` is an optional subset of the join keys that is cheaper to count when detecting hot keys.
    """
    if get_table_size_bytes(table) <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(table), list(keys), how)
    num_buckets = _salt_bucket_count(rows, crowded_by or keys)
    salted = rows.withColumn("piece", F.pmod(F.hash(*spread_by), num_buckets))
    replicated = table.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "piece"], how).drop("piece")


def sum_preceding_blocks(value_col: str) -> Column:
    """Sum ``value_col`` over the preceding blocks of the same file. Expects one row per ``FILE_BLOCK_KEYS``."""
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def with_running_sums(lines: DataFrame, **amounts: Column) -> DataFrame:
    """Add a running sum of each amount per file, in line order and including the current line."""
    with_blocks = lines.withColumns({"block": line_block_id(), **amounts})
    block_offsets = (
        with_blocks.groupBy(*FILE_BLOCK_KEYS)
        .agg(*sum_columns(*amounts))
        .select(
            *FILE_BLOCK_KEYS,
            F.struct(
                *(sum_preceding_blocks(name).alias(name) for name in amounts)
            ).alias("carried"),
        )
    )
    block_window = Window.partitionBy(*FILE_BLOCK_KEYS).orderBy("line_no")
    return (
        with_blocks.join(block_offsets, FILE_BLOCK_KEYS)
        .withColumns(
            {
                name: F.col(f"carried.{name}") + F.sum(name).over(block_window)
                for name in amounts
            }
        )
        .drop("block", "carried")
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark keeps only each task's top rows before the shuffle. These are ranked per task group, then overall.
    """
    rows = with_task_group(rows)
    for partition_keys in ([*keys, "heat"], keys):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order)
        )
        rows = rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
    return rows.drop("heat")


def with_overall_rank(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Add a 1-based ``overall_rank`` and the row count ``row_total`` using a distributed sort.

    The range partitions are materialized before counting because their bounds are sampled and would
    differ on recomputation. The broadcast offsets table has one row per shuffle partition.
    """
    sorted_rows = rows.orderBy(*order).withColumns(
        {"range_no": F.spark_partition_id(), "place": row_number_in_partition()}
    )
    materialized = materialize(sorted_rows)
    partition_counts = materialized.groupBy("range_no").count()
    offsets = partition_counts.selectExpr(
        "range_no",
        "sum(count) OVER (ORDER BY range_no) - count AS rows_before",
        "sum(count) OVER () AS row_total",
    )
    return (
        materialized.join(F.broadcast(offsets), "range_no")
        .withColumn("overall_rank", F.col("rows_before") + F.col("place"))
        .drop("range_no", "place", "rows_before")
    )
