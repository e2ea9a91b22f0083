"""Vectorized token counting for byte-level BPE.

The pre-tokens in a batch are stored as one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every sequence at once. A sequence with no mergeable pair is finished, and its length is its token count.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyloom.llm import ragged
from tallyloom.llm.chunks import cut_into_chunks
from tallyloom.llm.documents import doc_id, clean_text

# Bytes of text per batch. Larger batches deduplicate more words before merging but use more memory.
BATCH_BYTES = 4 * 2**20

NO_MERGE = np.iinfo(np.uint32).max

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model[option] for option in _MODEL_OPTIONS)
        and not any(
            token[option] for token in added_tokens for option in _ADDED_TOKEN_OPTIONS
        )
        and all(
            cut_into_chunks(
                pa.array([token["content"] for token in added_tokens], pa.string())
            ).per_text
            == 1
        )
    )


@dataclass(frozen=True)
class MergeTable:
    """Byte-level BPE lookup tables: the symbol ID for each byte, and merge pairs and their merged IDs by rank."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    products: np.ndarray
    added_tokens: re.Pattern

    @classmethod
    def from_file(cls, path: str) -> Self:
        config = json.loads(Tokenizer.from_file(path).to_str())
        if not _is_plain_byte_level_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        left, right, merged_ids = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
            .reshape(-1, 3)
            .T
        )
        rank_by_id = np.full(max(vocab.values()) + 1, -1)
        rank_by_id[merged_ids] = ranks = np.arange(len(merges))
        if np.any(np.maximum(rank_by_id[left], rank_by_id[right]) >= ranks):
            raise ValueError(f"{path} ranks a merge before one that makes its parts")
        extra_code_points = iter(range(256, 512))
        byte_symbols = [
            vocab[chr(byte if byte in _PRINTABLE else next(extra_code_points))]
            for byte in range(256)
        ]
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        return cls(
            np.array(byte_symbols, np.int32),
            pd.Index(left << 32 | right),
            merged_ids.astype(np.int32),
            pattern,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Unknown pairs yield -1, which wraps to ``NO_MERGE`` as uint32."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def surviving_symbols(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        data, offsets = ragged.to_byte_buffer(pre_tokens)
        symbols = self.byte_symbols[data]
        lengths = np.diff(offsets)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        counts = lengths.copy()
        active_indices = np.arange(len(lengths))
        while len(active_indices):
            offsets = ragged.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_positions] = True

            active_indices = active_indices[can_merge]
            lengths = np.add.reduceat(keep_mask, offsets[:-1])[can_merge]
            counts[active_indices] = lengths
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            ranks = ranks[remaining]
            new_positions = np.flatnonzero(is_merged[remaining])
            changed = np.concatenate([new_positions - 1, new_positions])
            ranks[changed] = self._ranks(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        return counts

    def _split_and_count(self, chunks: list[str]) -> np.ndarray:
        """Count tokens in chunks that may contain multiple pre-tokens or added tokens (one token each)."""
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        pre_tokens = []
        pre_token_counts = np.zeros(len(chunks), np.int64)
        added_counts = np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            parts = self.added_tokens.split(chunk)
            chunk_pre_tokens = [
                part[start:end]
                for part in parts
                for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
            ]
            pre_tokens += chunk_pre_tokens
            pre_token_counts[i], added_counts[i] = len(chunk_pre_tokens), len(parts) - 1
        return added_counts + ragged.segment_sums(
            self.surviving_symbols(pa.array(pre_tokens, pa.string())), pre_token_counts
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = cut_into_chunks(texts)
        is_word = pc.match_substring_regex(chunks.distinct, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        counts = np.empty(len(is_word), np.int64)
        counts[is_word] = self.surviving_symbols(chunks.distinct.filter(is_word))
        counts[~is_word] = self._split_and_count(
            chunks.distinct.filter(~is_word).to_pylist()
        )
        return ragged.segment_sums(counts[chunks.sequence], chunks.per_text)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other position in each run, from the left."""
    if not np.any(np.diff(positions) == 1):
        return positions
    _, run_lengths = ragged.find_runs(positions - np.arange(len(positions)))
    return positions[ragged.concat_ranges(0, run_lengths) % 2 == 0]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document, without a shuffle.

    Counts match the ``tokenizers`` library. The tokenizer file is read only on the driver and is rejected unless
    it is plain byte-level BPE. No special tokens are inserted, and any already in the text count as one token
    each. Null and empty texts have zero tokens. Null and duplicate IDs pass through unchanged.
    """
    merge_table = MergeTable.from_file(tokenizer_path)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches(batches, BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(merge_table.count(batch["text"]))
            )

    texts = documents.select(
        doc_id(),
        F.octet_length(clean_text()).cast("long").alias("n_bytes"),
        clean_text(),
    )
    return texts.mapInArrow(count_partition, "doc_id long, n_bytes long, n_tokens long")
