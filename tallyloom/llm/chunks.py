"""Split texts into chunks that can be tokenised independently, so that a repeated word is tokenised only once."""

from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.ragged import from_byte_buffer, to_byte_buffer

_ANY_BYTE = set(range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_POSSIBLE_SPACE_BYTES = {0x80, 0x81, 0x9A, 0xC2}

# A chunk starts at the last byte of a three-byte window matching one of these rules: whitespace after
# non-whitespace, or punctuation after a letter. Word-level pre-tokenisers split at both boundaries.
_SPLIT_RULES = (
    (_ANY_BYTE, range(0x21, 0x7F), b" \n"),
    (_ANY_BYTE - _POSSIBLE_SPACE_BYTES, range(0x80, 0xC0), b" \n"),
    (_ANY_BYTE, ascii_letters.encode(), b".,;:!?"),
)
_SPLIT_RULE_MASKS = [
    bytes(
        sum(
            1 << rule_idx
            for rule_idx, allowed in enumerate(allowed_by_rule)
            if byte in allowed
        )
        for byte in range(256)
    )
    for allowed_by_rule in zip(*_SPLIT_RULES)
]


class Chunks(NamedTuple):
    distinct: pa.Array
    # The chunks of all texts in order, as indices into ``distinct``.
    sequence: np.ndarray
    per_text: np.ndarray


def cut_into_chunks(texts: pa.Array) -> Chunks:
    data, text_offsets = to_byte_buffer(texts)
    raw = data.tobytes()
    first, second, third = (
        np.frombuffer(raw.translate(mask_table), np.uint8)
        for mask_table in _SPLIT_RULE_MASKS
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = first[:-2] & second[1:-1] & third[2:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, chunk_offsets, pa.string()).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(np.searchsorted(chunk_offsets, text_offsets)),
    )
