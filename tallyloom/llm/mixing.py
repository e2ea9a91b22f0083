"""Mix sources according to target weights, in blocks with a fixed word count.

Each source's documents are concatenated in pseudorandom order and split into numbered blocks. Each output shard
samples its slot count per source from a multinomial. A source's n-th slot overall is assigned the block at
index n of a pseudorandom permutation, with a new permutation for each epoch, so no block repeats until all
have been used. Slots are then joined to blocks on the block index.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import ragged
from tallyloom.llm.documents import doc_id, fingerprint, clean_text
from tallyloom.llm.prefix_sums import with_offsets_by
from tallyloom.sources.scratch import materialize, scratch_tables

# One row per source is collected and broadcast, so a corpus with more sources than this is rejected.
MAX_SOURCES = 100_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FEISTEL_ROUNDS = 6

Weights = Mapping[str | None, float] | Sequence[float]


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate ``budget * sum(sizes)`` by weight, redistributing any excess over a source's ``max_epochs * size``."""
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(budget) * sum(sizes)
    remaining_weight = sum(positive_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                ragged.splitmix64(key + right * _FEISTEL_ROUNDS + round_index) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_capped_multinomial(
    capacities: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample slot counts in proportion to ``capacities``, resampling any slots that exceed a source's capacity."""
    counts = np.zeros_like(capacities)
    while num_unassigned := num_slots - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(num_unassigned, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class Schedule:
    """Assignment of blocks to slots, given each source's size and target word count (``wanted``)."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        full_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return full_epochs * self.blocks - (-remainder // self.block_words)

    @property
    def shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source slot counts for all preceding shards combined, and for this shard.

        The shard range is bisected repeatedly, with a separate seed for each split. This lets each task compute
        its shard independently, while the shards still sum exactly to the per-source totals.
        """
        low, high, counts = 0, self.shards, self.draws
        preceding_counts = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                counts, (middle - low) * self.shard_blocks, rng
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                preceding_counts = preceding_counts + left_counts
        return preceding_counts, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the shard's slots. A source's partial block ends each epoch; its final draw is truncated to fit."""
        preceding_counts, counts = self.counts(shard)
        source = ragged.segment_ids(counts)
        epoch, position = np.divmod(
            ragged.concat_ranges(preceding_counts, counts), self.blocks[source]
        )
        size = self.sizes[source]
        full_blocks = self.sizes[source] // self.block_words
        keys = ragged.splitmix64(
            ragged.splitmix64((epoch * MAX_SOURCES + source).astype(np.uint64))
            + self.seed
        )
        block = position.copy()
        is_full = position < full_blocks
        block[is_full] = permute_indices(
            position[is_full], full_blocks[is_full], keys[is_full]
        )
        remaining_in_epoch = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - position * self.block_words
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([self.seed, shard, shard]).permutation(
                    len(source)
                ),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "slot_words": np.minimum(remaining_in_epoch, self.block_words),
            }
        )


def _content_hash() -> Column:
    """Hash all columns of a row, so that rows with the same hash are interchangeable.

    The fields are nullable to match the materialized schema. Otherwise a join would add a cast and reshuffle the texts.
    """
    row_json = F.to_json(F.struct("*").withField("text", fingerprint("text")))
    return fingerprint(row_json).cast("struct<high: long, low: long>").alias("content")


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources, built without shuffling any text."""

    documents: DataFrame
    # One row per segment (the part of a document within one block) and slot. Unused segments have zero ``words``.
    stretches: DataFrame

    def pieces(self) -> DataFrame:
        """Return the document spans (``first_word``, ``words``) at each ``shard``, ``slot`` and ``offset``."""
        columns = (
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "block",
            "doc_id",
            "first_word",
            "words",
        )
        return self.stretches.filter("words > 0").select(*columns)

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and its sampled word count (``taken``)."""
        columns = ("doc_id", "size", "source_size", "target")
        usage_by_row = self.stretches.groupBy("row_no", *columns, "source").agg(
            F.sum("words").alias("taken")
        )
        return usage_by_row.select(*columns, "taken", "source")

    def mixed_documents(self) -> DataFrame:
        """Return the documents with all their columns, once for each epoch that samples from them.

        If an epoch samples only some of a document's blocks, the text is reduced to the words in those blocks.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "words")))
        usage_by_epoch = (
            self.stretches.filter("words > 0")
            .groupBy("row_no", "epoch", "content", "size")
            .agg(F.when(F.sum("words") < F.col("size"), spans).alias("passages"))
        )
        distinct_documents = self.documents.select(
            _content_hash(), F.struct("*").alias("row")
        ).dropDuplicates(["content"])
        is_partial = F.col("passages").isNotNull()
        words = F.when(
            is_partial,
            F.regexp_extract_all(
                "row.text", F.lit(_WORD_PATTERN + r"[\x20\x09-\x0D]*"), 0
            ),
        )
        sampled_words = F.transform(
            "passages",
            lambda span: F.slice("all_words", span["first_word"] + 1, span["words"]),
        )
        text = F.when(F.col("all_words").isNull(), F.col("row.text")).otherwise(
            F.array_join(F.flatten(sampled_words), "")
        )
        return (
            usage_by_epoch.join(distinct_documents, "content")
            .withColumn("all_words", words)
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def _build_source_table(
    document_sizes: DataFrame, weights: Weights, budget: float, max_epochs: float
) -> pa.Table:
    """Return each source's size, start offset and target, sorted by name in code point order with null last."""
    totals = dict(document_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"cannot mix more than {MAX_SOURCES} sources")
    names = sorted(totals, key=lambda name: (name is None, name))
    weights_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    sizes = [totals[name] for name in names]
    targets = allocate_source_targets(
        sizes, [weights_by_source.get(name, 0) for name in names], budget, max_epochs
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "source_start": ragged.lengths_to_offsets(sizes)[:-1],
            "target": np.array(targets),
        }
    )


def _split_into_segments(document_offsets: DataFrame, schedule: Schedule) -> DataFrame:
    """Split documents at block boundaries using their ``start`` offset within the source, and join them to slots."""

    def generate_slots(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            schedule.slots(shard)
            for batch in shard_batches
            for shard in batch["id"].to_pylist()
        )

    schema = (
        "shard long, slot long, source_no long, epoch long, block long, slot_words long"
    )
    slots = document_offsets.sparkSession.range(schedule.shards).mapInArrow(
        generate_slots, schema
    )
    block_words = schedule.block_words
    blocks = F.expr(
        f"if(size > 0, sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}), array(NULL))"
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    segment_end = F.least(
        F.col("start") + F.col("size"), block_start + F.coalesce("slot_words", F.lit(0))
    )
    return (
        document_offsets.withColumn("block", F.explode(blocks))
        # Texts without words belong to no block. Salt their null join key to avoid skew.
        .withColumn(
            "block",
            F.coalesce("block", F.lit(-1) - F.pmod(F.hash("row_no"), F.lit(2**30))),
        )
        .join(slots, ["source_no", "block"], "left")
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": (segment_start - F.col("start")).cast("int"),
                "words": F.greatest(segment_end - segment_start, F.lit(0)).cast("int"),
            }
        )
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count from documents with a ``source`` column.

    ``weights`` is a mapping by source, or a sequence cycled over the sources in code point order with null last.
    Sources without a positive weight are excluded. Each source contributes its target, rounded to the nearest word
    and capped at ``max_epochs`` times its word count. The plan does not depend on how the input is partitioned.

    Words are separated by ASCII whitespace. Null and empty texts have no words and are never sampled. A null
    source is treated as a separate source. Duplicate rows and rows with a null ID are treated as regular documents.
    """
    if min(block_words, shard_blocks) < 1 or min(budget, max_epochs, seed) < 0:
        raise ValueError(
            "block_words and shard_blocks must be positive; budget, max_epochs and seed not negative"
        )
    spark = documents.sparkSession
    word_count = F.regexp_count(clean_text(), F.lit(_WORD_PATTERN)).cast("long")
    with scratch_tables(spark) as store:
        metadata = documents.select(
            doc_id(),
            F.col("source").cast("string"),
            word_count.alias("size"),
            _content_hash(),
        )
        document_sizes = store(
            metadata.withColumn("row_no", F.monotonically_increasing_id())
        )
        sources = _build_source_table(document_sizes, weights, budget, max_epochs)
        with_source_stats = document_sizes.join(
            F.broadcast(spark.createDataFrame(sources)), F.expr("source <=> name")
        ).drop("name")
        document_offsets = with_offsets_by(
            with_source_stats,
            ["source_no", F.xxhash64(F.lit(seed), "content"), "row_no"],
            materialize,
        )
    target_words = np.rint(sources["target"].to_numpy()).astype(np.int64)
    schedule = Schedule(
        sources["source_size"].to_numpy(), target_words, block_words, shard_blocks, seed
    )
    return MixPlan(
        documents,
        _split_into_segments(
            document_offsets.withColumn("start", F.expr("offset - source_start")),
            schedule,
        ),
    )
