"""Cutting a corpus into shards of equal bytes at sampled splitters. Built-in functions only.

Documents are ordered by a hash of their text and then of their id. The quantiles of a size-weighted sample of
these keys cut that order into ranges. The ranges are measured exactly, and overfull ones are sampled and cut
again. A shard is a run of many ranges, so it is numbered and written by many tasks.
"""

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.documents import doc_id, clean_text
from tallyloom.sources.scratch import scratch_tables

ID_BYTES = 8

# A range is overfull above a shard's size over ``RANGES_PER_SHARD``, or above ``RANGE_BYTES``. That limit is
# never below the total over ``FINEST_CUT``, which bounds the samples and the ranges that are collected.
RANGES_PER_SHARD = 64
RANGE_BYTES = 256 * 2**20
MIN_RANGE_BYTES = 2**16
SAMPLES_PER_RANGE = 4

Key = tuple[int, int]


class KeyRange(NamedTuple):
    number: int
    size: int
    rows: int
    first: Key
    last: Key


def _document_size() -> Column:
    return (F.octet_length(clean_text()).cast("long") + ID_BYTES).alias("size")


def _shard_key() -> Column:
    return F.struct(
        F.xxhash64(clean_text()).alias("text"), F.xxhash64(doc_id()).alias("id")
    ).alias("key")


def _array_literal(values: list, element_type: str) -> Column:
    """An array that Catalyst folds into one literal, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _range_index(splitters: list[Key]) -> Column:
    """How many of the sorted splitters are at most the row's key, by binary search."""
    table = _array_literal(
        [{"text": text, "id": member} for text, member in splitters],
        "struct<text: long, id: long>",
    )
    strides = _array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(passed: Column, stride: Column) -> Column:
        return F.when(
            F.get(table, passed + stride - 1) <= F.col("key"), passed + stride
        ).otherwise(passed)

    return F.aggregate(strides, F.lit(0), advance).alias("range")


def _lookup_by_range(values: dict[int, object], element_type: str) -> Column:
    """The value of the row's ``range``, or null if it has none."""
    listed = [values.get(number) for number in range(max(values, default=0) + 1)]
    return F.get(_array_literal(listed, element_type), "range")


def _collect_range_stats(keys: DataFrame) -> list[KeyRange]:
    measured = keys.groupBy("range").agg(
        F.sum("size"), F.count("*"), F.min("key"), F.max("key")
    )
    return sorted(KeyRange(*row) for row in measured.collect())


def _sample_splitters(keys: DataFrame, spacing: float, seed: int) -> list[Key]:
    """Keys that lie about ``spacing`` bytes apart: the quantiles of a sample drawn in proportion to size."""
    bytes_per_sample = spacing / SAMPLES_PER_RANGE
    uniform = F.xxhash64(F.lit(seed), "key") / 2.0**64 + 0.5
    sample = keys.filter(uniform * bytes_per_sample < F.col("size"))
    weights = sample.groupBy("key").agg(
        F.sum(F.greatest("size", F.lit(bytes_per_sample)))
    )
    splitters, since_last = [], 0.0
    for key, weight in sorted(weights.collect()):
        if since_last + weight / 2 > spacing:
            splitters.append(key)
            since_last = 0.0
        since_last += weight
    return splitters


def _plan_ranges(documents: DataFrame, shards: int) -> tuple[list[Key], list[KeyRange]]:
    """Splitters between which no range of several keys is overfull, and the ranges that hold rows."""
    with scratch_tables(documents.sparkSession) as store:
        keys = store(documents.select(_shard_key(), _document_size())).withColumn(
            "range", F.lit(0)
        )
        splitters, ranges = [], _collect_range_stats(keys)
        total = sum(part.size for part in ranges)
        limit = max(
            min(total / shards / RANGES_PER_SHARD, RANGE_BYTES), total / MIN_RANGE_BYTES
        )
        while overfull := [
            part for part in ranges if part.size > limit and part.first != part.last
        ]:
            crowded = keys.filter(
                _lookup_by_range({part.number: True for part in overfull}, "boolean")
            )
            sampled = _sample_splitters(crowded, limit / 3, seed=len(splitters))
            # Cutting off its last key makes a range smaller even if the sample missed it.
            splitters = sorted(
                {*splitters, *sampled, *(part.last for part in overfull)}
            )
            keys = keys.select("key", "size", _range_index(splitters))
            ranges = _collect_range_stats(keys)
    return splitters, ranges


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """The documents with their ``size``, their ``shard`` from 0, and their gapless ``slot`` in it from 0.

    The size is the text's bytes plus 8 for the id, so null and empty texts weigh 8. A shard misses the mean
    size by at most a 64th, or by the largest document. Shards are shuffled samples of the corpus, the same
    however the input is partitioned. Equal texts take neighbouring slots and part only where a shard ends.
    Rows equal in both id and text stay together, in any order. A null id is an id like any other. With fewer
    documents than shards, some shards are empty.
    """
    if not 1 <= shards <= MIN_RANGE_BYTES:
        raise ValueError(f"shards must be from 1 to {MIN_RANGE_BYTES}")
    splitters, ranges = _plan_ranges(documents, shards)
    total = sum(part.size for part in ranges)
    before = 0
    shard_of, first_slot, filled = {}, {}, Counter()
    for part in ranges:
        shard = shard_of[part.number] = (2 * before + part.size) * shards // (2 * total)
        first_slot[part.number] = filled[shard]
        filled[shard] += part.rows
        before += part.size

    placed = (
        documents.select(F.struct("*").alias("row"), _shard_key(), _document_size())
        .select("*", _range_index(splitters))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
        )
    )
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", _lookup_by_range(shard_of, "int"))
        .withField("slot", _lookup_by_range(first_slot, "long") + F.col("place"))
    )
    return placed.select(row.alias("row")).select("row.*")


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write a new folder of Parquet files with a ``shard=N`` folder for each shard, each file in slot order."""
    assign_shards(documents, shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
