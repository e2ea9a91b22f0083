"""Vectorized word tokenization and hashing that avoids allocating a Python object per word."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm import ragged

# Bytes of text hashed per batch, sized so that the arrays fit in the CPU cache.
BATCH_BYTES = 2**19

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def all_but_spaces() -> np.ndarray:
    """Return a word-character mask, indexed by code point, that matches everything except whitespace."""
    return ~np.strings.isspace(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    )


@cache
def letters_and_digits() -> np.ndarray:
    """Return a word-character mask, indexed by code point, that matches letters, combining marks and digits."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


class SpanHashes:
    """Polynomial rolling hashes for arbitrary spans of an array. Each hash depends only on the span's contents."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        terms = np.cumprod(
            np.broadcast_to(np.uint64(_BASE), len(values)), out=self._sums[1:]
        )
        terms *= values + 1
        np.cumsum(terms, out=terms)
        self._unshift = np.cumprod(
            np.broadcast_to(np.uint64(_INVERSE_BASE), len(values) + 1)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ragged.splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )


class Words(NamedTuple):
    characters: SpanHashes
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` characters if given."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return self.characters.between(self.starts, ends)


def tokenize_words(texts: pa.Array, is_word_char: np.ndarray) -> Words:
    """Lowercase the texts and split them into words, preserving order."""
    lowercased = [text.lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("\n".join(lowercased).encode("utf-32-le"), np.uint32)
    boundaries = np.flatnonzero(
        np.diff(is_word_char.take(code_points), prepend=False, append=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    text_offsets = ragged.lengths_to_offsets([len(text) + 1 for text in lowercased])
    return Words(
        SpanHashes(code_points),
        starts,
        ends,
        np.diff(np.searchsorted(starts, text_offsets)),
    )
