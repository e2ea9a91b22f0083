"""BagMinHash signatures (Ertl, KDD 2018) of texts represented as multisets of word shingles.

Each shingle has one Poisson process per weight level (1, 2, 3, ...). Each point is assigned to one signature
component, and each component keeps the earliest point among the levels covered by the text's shingle weights. The
probability that two texts match in a component is then exactly their weighted Jaccard similarity.

Levels are not simulated individually. They are grouped into tiers (0, 1], (1, 2], (2, 4], ..., each a single process
whose points are assigned to its levels at random. A process stops once it exceeds the text's largest component.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm import ragged
from tallyloom.llm.words import SpanHashes, tokenize_words

# Shingle hashes use 48 bits. The remaining bits of a uint64 hold a text, tier or occurrence index.
_SHINGLE_BITS = 48
_STRIDE = 0xD1342543DE82EF95
# A point is its arrival time with an ID in the low bits. Signatures keep only the ID, which rounding cannot affect.
_SHINGLE_ID_MASK = np.uint64(2**24 - 1)
_INFINITY_BITS = np.float64(np.inf).view(np.uint64)


class ShingleBags(NamedTuple):
    """Distinct shingles and their occurrence counts for a batch of texts, grouped by text."""

    shingles: np.ndarray
    weights: np.ndarray
    per_text: np.ndarray

    def totals(self) -> np.ndarray:
        return ragged.segment_sums(self.weights, self.per_text)

    def occurrences(self) -> np.ndarray:
        """Return a distinct value per shingle occurrence, so multiset overlap can be computed as set overlap."""
        return (
            np.repeat(self.shingles, self.weights)
            + ragged.concat_ranges(0, self.weights).astype(np.uint64) * _STRIDE
        )


def build_shingle_bags(
    texts: pa.Array, shingle_size: int, word_char_mask: np.ndarray
) -> ShingleBags:
    """Build shingle bags for up to 65,536 texts. A text that is empty or shorter than a shingle yields one shingle."""
    words = tokenize_words(texts, word_char_mask)
    counts = np.maximum(words.per_text - shingle_size + 1, 1)
    starts = ragged.concat_ranges(
        ragged.lengths_to_offsets(words.per_text)[:-1], counts
    )
    ends = starts + np.repeat(np.minimum(words.per_text, shingle_size), counts)
    shingles = SpanHashes(words.hashes()).between(starts, ends) >> (64 - _SHINGLE_BITS)
    sorted_keys = np.sort(
        ragged.segment_ids(counts).astype(np.uint64) << _SHINGLE_BITS | shingles
    )
    run_starts, weights = ragged.find_runs(sorted_keys)
    per_text = np.diff(np.searchsorted(run_starts, ragged.lengths_to_offsets(counts)))
    return ShingleBags(
        sorted_keys[run_starts] & (2**_SHINGLE_BITS - 1), weights, per_text
    )


def compute_signatures(bags: ShingleBags, signature_size: int) -> np.ndarray:
    """Return a signature matrix with one row of ``signature_size`` components per text."""
    tier_counts = 1 + np.frexp(bags.weights - 1)[1]
    shingle_idx = ragged.segment_ids(tier_counts)
    tier = ragged.concat_ranges(0, tier_counts)
    text_idx, levels_below = (
        ragged.segment_ids(bags.per_text)[shingle_idx],
        (1 << tier) >> 1,
    )
    rate = np.maximum(levels_below, 1)
    levels_covered = bags.weights[shingle_idx] - levels_below
    seed = ragged.splitmix64(
        bags.shingles[shingle_idx] | tier.astype(np.uint64) << _SHINGLE_BITS
    )

    min_points = np.full((len(bags.per_text), signature_size), _INFINITY_BITS)
    last_time, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        draw_indices = np.arange(
            num_drawn + 1, num_drawn + num_drawn // 2 + 2, dtype=np.uint64
        )
        time_hash = ragged.splitmix64(seed + draw_indices[:, None] * _STRIDE)
        slot_hash = (ragged.splitmix64(time_hash) >> 1).view(np.int64)
        times = (
            last_time
            - np.cumsum(
                np.log(((time_hash >> 24).view(np.int64) + 0.5) / 2**40), axis=0
            )
            / rate
        )
        component = (slot_hash >> 32) * signature_size >> 31
        points = np.where(
            slot_hash & (rate - 1) < levels_covered,
            times.view(np.uint64) & ~_SHINGLE_ID_MASK | time_hash & _SHINGLE_ID_MASK,
            _INFINITY_BITS,
        )
        np.minimum.at(
            min_points.ravel(),
            (text_idx * signature_size + component).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(
            times[-1].view(np.uint64)
            <= (min_points.max(axis=1) | _SHINGLE_ID_MASK)[text_idx]
        )
        seed, text_idx, rate, levels_covered, last_time = (
            values[active]
            for values in (seed, text_idx, rate, levels_covered, times[-1])
        )
        num_drawn += len(draw_indices)
    return min_points & _SHINGLE_ID_MASK


def compute_lsh_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal bands and return one bucket hash per band."""
    indexed_signatures = (
        signatures | np.arange(signatures.shape[1], dtype=np.uint64) << 32
    )
    return (
        ragged.splitmix64(indexed_signatures)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
