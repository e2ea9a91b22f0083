"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In each round, a few neighbouring partitions exchange runs so that each
owns one part of their digest range and merges the runs it receives. Every range therefore has its own binomial
merge tree, and no task holds more than about one run of records. At every level, records with the same digest are
verified by SHA-256 and length, then reduced to the one with the smallest id, so each task emits a single record
even for a text with a billion duplicates.
"""

from collections.abc import Callable, Iterator
from math import ceil, log
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import ragged
from tallyloom.llm.documents import (
    ascii_lower,
    doc_id,
    filter_kept_documents,
    row_key,
    clean_text,
)
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import materialize

RUN_RECORDS = 500_000

# Sort order within a duplicate group: non-null ids first, then id, exact text hash and a unique row number.
_ID_FIELDS = ("lacks_id", "ranked_id", "variant", "row_no")
_INT_FIELDS = ("digest", "size", *_ID_FIELDS, "copies")
_RECORD_DTYPE = np.dtype([("sha256", "V32"), *((name, "<i8") for name in _INT_FIELDS)])
_RUN_SCHEMA = "origin long, digest_range long, run binary"


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with a single record per distinct text, summing the copy counts."""
    records = np.concatenate(runs)
    # The stable sort detects presorted runs and only needs to merge them.
    records = records[np.argsort(records["digest"], kind="stable")]
    starts, lengths = ragged.find_runs(
        records["digest"], records["sha256"], records["size"]
    )
    if np.any(np.diff(records["digest"][starts]) == 0):
        # Digest collision: duplicates of the colliding texts may not be adjacent yet.
        records.sort(order=["digest", "sha256", "size"])
        starts, lengths = ragged.find_runs(
            records["digest"], records["sha256"], records["size"]
        )
    is_smallest = np.ones(len(records), bool)
    for name in _ID_FIELDS:
        values = np.where(is_smallest, records[name], np.iinfo(np.int64).max)
        is_smallest &= values == np.repeat(np.minimum.reduceat(values, starts), lengths)
    merged = records[is_smallest]
    merged["copies"] = ragged.segment_sums(records["copies"], lengths)
    return merged


def _batch_to_records(batch: pa.RecordBatch) -> np.ndarray:
    records = np.empty(len(batch), _RECORD_DTYPE)
    records["sha256"] = ragged.to_byte_buffer(batch["sha256"])[0].view("V32")
    for name in _INT_FIELDS:
        records[name] = batch[name].to_numpy()
    return records


def _partition_run(run: np.ndarray, origin: int, num_ranges: int) -> pa.RecordBatch:
    """Partition a sorted run into ``num_ranges`` equal-width digest ranges."""
    digest_range = (run["digest"] >> 32) * num_ranges >> 32
    starts, lengths = ragged.find_runs(digest_range)
    parts = [
        run[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "origin": [origin] * len(parts),
            "digest_range": digest_range[starts],
            "run": parts,
        }
    )


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), _RECORD_DTYPE) for run in received["run"]]
    )


def _find_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_received_runs(received)
    run = run[run["copies"] > 1]
    return pa.table(
        {
            "sha256": pa.array(run["sha256"].tolist(), pa.binary()),
            "first_id": pa.array(run["ranked_id"], mask=run["lacks_id"] == 1),
            "first_row": run["row_no"],
            "group_size": run["copies"],
        }
    )


def _merge_and_repartition(
    runs: DataFrame, merge_factor: int, next_num_ranges: int
) -> DataFrame:
    """Run one intermediate merge round: merge each group's runs and partition the result for the next round."""

    def merge_and_partition(received: pa.Table) -> pa.Table:
        origin = received["origin"][0].as_py() // merge_factor
        return pa.Table.from_batches(
            [_partition_run(_merge_received_runs(received), origin, next_num_ranges)]
        )

    return runs.groupBy("origin", "digest_range").applyInArrow(
        merge_and_partition, _RUN_SCHEMA
    )


def _tree_merge(records: DataFrame, fan_in: int) -> DataFrame:
    """Return one row for each text that occurs more than once in the materialized records."""
    num_leaves = max(records.rdd.getNumPartitions(), 2)
    num_rounds = ceil(log(num_leaves, fan_in))
    merge_factor = next(
        factor
        for factor in range(2, num_leaves + 1)
        if factor**num_rounds >= num_leaves
    )
    num_ranges = merge_factor * max(1, ceil(records.count() / num_leaves / RUN_RECORDS))

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin = TaskContext.get().partitionId() // merge_factor
        buffer = []
        for batch in filter(len, batches):
            buffer.append(_batch_to_records(batch))
            if sum(map(len, buffer)) >= RUN_RECORDS:
                yield _partition_run(merge_runs(buffer), origin, num_ranges)
                buffer = []
        if buffer:
            yield _partition_run(merge_runs(buffer), origin, num_ranges)

    runs = records.select(*_RECORD_DTYPE.names).mapInArrow(build_leaf_runs, _RUN_SCHEMA)
    for level in range(1, num_rounds):
        runs = _merge_and_repartition(
            runs, merge_factor, num_ranges * merge_factor**level
        )
    schema = "sha256 binary, first_id long, first_row long, group_size long"
    return runs.groupBy("digest_range").applyInArrow(_find_duplicate_groups, schema)


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalize: Callable[[Column], Column] = ascii_lower,
    fan_in: int = 8,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each document.

    Rows are grouped by normalised text, with null and empty texts in the same group. Exactly one row per group is
    kept: the one with the smallest or largest id, even if that id is duplicated. A null id is kept only if the group
    has no non-null id. At most ``fan_in`` partitions exchange runs in a round. No text is shuffled.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def apply_id_order(id_col: Column) -> Column:
        """Map ids so that the one to keep sorts first. This mapping is its own inverse."""
        return id_col if keep == "smallest" else F.bitwise_not(id_col)

    records = materialize(
        documents.select(
            doc_id(), row_key(), normalize(clean_text()).alias("text")
        ).select(
            "doc_id",
            "row_key",
            F.xxhash64("text").alias("digest"),
            F.unhex(F.sha2("text", 256)).alias("sha256"),
            F.octet_length("text").alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    ).withColumns(
        {
            "lacks_id": F.col("doc_id").isNull().cast("int"),
            "ranked_id": F.coalesce(apply_id_order(F.col("doc_id")), F.lit(0)),
            "variant": F.col("row_key.text.high"),
            "copies": F.lit(1),
        }
    )
    duplicate_groups = materialize(_tree_merge(records, fan_in))
    return skew_aware_join(
        records, duplicate_groups, ["sha256"], "left", ["row_no"]
    ).select(
        "doc_id",
        F.coalesce(apply_id_order(F.col("first_id")), "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("first_row", "row_no") == F.col("row_no")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Deduplicate documents using ``find_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents, **options))
