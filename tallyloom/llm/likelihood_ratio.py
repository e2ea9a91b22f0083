"""Log-likelihood ratio scoring of texts under a pair of Kneser-Ney models of any size.

Each model entry adds a fixed weight to the log-likelihood ratio that backing off would give. A text's score is
therefore a sum, over its words, of the weights of four keys: stem, word, context (the preceding word) and bigram.
Neutral stems, words and bigrams have zero weight, so the weight table grows with the vocabulary, not its bigrams.

Weights of the most frequent keys are broadcast and summed map-side. The remaining keys are pre-filtered with a Bloom
filter and joined to the rare weights. The filter has no false negatives, so the cutoff does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import ragged
from tallyloom.llm.documents import short_lived_shuffles, small_arrow_batches
from tallyloom.llm.kneser_ney import (
    SPELLING_BITS,
    STEM_BITS,
    TEXT_START,
    ModelPair,
    lag_within_text,
    word_ids,
)
from tallyloom.llm.words import BATCH_BYTES, letters_and_digits
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import materialize, scratch_tables

# Limit on both the number of broadcast weights and the number of Bloom filter cells: 48 MB in total.
MAX_BROADCAST_WEIGHTS = 2_000_000

# A bigram key combines its two word IDs into 64 bits. Other keys carry a type tag in the bits above the ID.
_ID_BITS = STEM_BITS + SPELLING_BITS
_STEM, _WORD, _CONTEXT = (tag << _ID_BITS for tag in (1, 2, 3))

# Each key sets three bits in one 64-bit Bloom filter cell, indexed by the 6-bit slices of the key at these offsets.
_BLOOM_PROBE_SHIFTS = (0, 16, 22)


def _build_lookup_keys(
    ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the four lookup keys of each word in order, and the key count of each text."""
    contexts = lag_within_text(ids, word_counts, TEXT_START)
    bigram_keys = contexts << (64 - _ID_BITS) ^ ids
    keys_by_type = [
        (ids >> SPELLING_BITS) + _STEM,
        ids + _WORD,
        contexts + _CONTEXT,
        bigram_keys,
    ]
    return np.column_stack(keys_by_type).ravel(), len(keys_by_type) * word_counts


def _build_weight_table(models: ModelPair) -> DataFrame:
    """Return each model entry's ``key``, ``weight`` and fine-grained log-frequency bucket (``grade``)."""
    weight = F.expr(
        "ln(probability.toxic / probability.ordinary) - ln(fallback.toxic / fallback.ordinary) AS weight"
    )
    frequency_bucket = F.expr("floor(8 * log2(occurrences)) AS grade")
    stems, words, contexts, bigrams = (
        entries.select(key.alias("key"), weight, frequency_bucket)
        for entries, key in (
            (models.stems.where("leans"), F.col("stem") + _STEM),
            (models.words.where("leans"), F.col("word") + _WORD),
            (models.contexts, F.col("context") + _CONTEXT),
            (
                models.pairs.where("leans"),
                F.shiftleft("context", 64 - _ID_BITS).bitwiseXOR(F.col("word")),
            ),
        )
    )
    return stems.union(words).union(contexts).union(bigrams)


def _build_bloom_filter(entries: DataFrame, num_cells: int) -> np.ndarray:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    cell_masks = (
        entries.groupBy(F.pmod("key", F.lit(num_cells)).alias("cell"))
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_cells, np.int64)
    bloom[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (keys >> shift & 63) for shift in _BLOOM_PROBE_SHIFTS]
    )
    return bloom[keys % len(bloom)] & masks == masks


@dataclass(frozen=True)
class LikelihoodRatio:
    per_word: float
    # Weights of the most frequent keys, and a Bloom filter of the remaining keys.
    broadcast: Broadcast[tuple[pd.Series, np.ndarray]]
    # Materialized weights that are not broadcast, if any.
    rare: DataFrame | None

    def _by_common_weights(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its count of ``words``, a partial ``log_ratio`` and unresolved keys (``open_keys``)."""
        per_word = self.per_word
        broadcast = self.broadcast
        word_char_mask = letters_and_digits()
        has_rare = self.rare is not None

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            common_weights, bloom = broadcast.value
            weights = np.append(common_weights.to_numpy(), 0.0)
            for batch in ragged.split_batches(batches, BATCH_BYTES):
                ids, word_counts = word_ids(batch["text"], word_char_mask)
                keys, key_counts = _build_lookup_keys(ids, word_counts)
                weight_indices = common_weights.index.get_indexer(keys)
                miss_indices = np.flatnonzero((weight_indices < 0) & has_rare)
                candidate_indices = miss_indices[
                    _might_contain(bloom, keys[miss_indices])
                ]
                offsets = np.searchsorted(
                    candidate_indices, ragged.lengths_to_offsets(key_counts)
                ).astype(np.int32)
                yield (
                    batch.drop_columns("text")
                    .append_column("words", pa.array(word_counts))
                    .append_column(
                        "log_ratio",
                        pa.array(
                            per_word * word_counts
                            + ragged.segment_sums(weights[weight_indices], key_counts)
                        ),
                    )
                    .append_column(
                        "open_keys",
                        pa.ListArray.from_arrays(offsets, keys[candidate_indices]),
                    )
                )

        added_columns_ddl = "words long, log_ratio double, open_keys array<long>"
        return texts.mapInArrow(
            score_batches, f"{texts.drop('text').schema.toDDL()}, {added_columns_ddl}"
        )

    def compare(self, texts: DataFrame) -> DataFrame:
        """Return a materialized table with ``text`` replaced by its word count (``words``) and its toxic minus
        ordinary log-likelihood (``log_ratio``). The texts are read once and never shuffled.
        """
        spark = texts.sparkSession
        partial_scores = self._by_common_weights(texts)
        with scratch_tables(spark) as store, small_arrow_batches(
            spark
        ), short_lived_shuffles(spark):
            if self.rare is None:
                return materialize(partial_scores.drop("open_keys"))
            partial_scores = store(
                partial_scores.withColumn("row_no", F.monotonically_increasing_id())
            )
            candidate_keys = partial_scores.select(
                "row_no", F.explode("open_keys").alias("key")
            )
            matched_weights = skew_aware_join(
                candidate_keys, self.rare, ["key"], "inner", ["row_no"]
            )
            scores = partial_scores.join(
                matched_weights.groupBy("row_no").agg(F.sum("weight").alias("rest")),
                "row_no",
                "left",
            )
            scores = scores.withColumn(
                "log_ratio", F.expr("log_ratio + coalesce(rest, 0)")
            )
            return materialize(scores.drop("row_no", "open_keys", "rest"))


def build_likelihood_ratio(
    models: ModelPair, broadcast_weights: int = MAX_BROADCAST_WEIGHTS
) -> LikelihoodRatio:
    """Build a scorer that no longer depends on the model tables. Only the data to broadcast is collected."""
    weights = materialize(_build_weight_table(models))
    bucket_counts = sorted(weights.groupBy("grade").count().collect(), reverse=True)
    cumulative_counts = accumulate(count for _, count in bucket_counts)
    rare_buckets = {
        bucket: count
        for (bucket, count), total in zip(bucket_counts, cumulative_counts)
        if total > broadcast_weights
    }
    is_rare = F.col("grade") <= max(rare_buckets, default=-1)
    common_weights = (
        weights.where(~is_rare)
        .drop("grade")
        .toArrow()
        .to_pandas()
        .groupby("key")["weight"]
        .sum()
    )
    rare_weights, bloom = None, np.zeros(1, np.int64)
    if rare_buckets:
        rare_weights = weights.where(is_rare).drop("grade")
        # Use an odd number of cells so that every bit of a key affects its cell index.
        bloom = _build_bloom_filter(
            rare_weights, min(sum(rare_buckets.values()) // 2, broadcast_weights) | 1
        )
    per_word = log(models.unknown["toxic"] / models.unknown["ordinary"])
    return LikelihoodRatio(
        per_word,
        weights.sparkSession.sparkContext.broadcast((common_weights, bloom)),
        rare_weights,
    )
