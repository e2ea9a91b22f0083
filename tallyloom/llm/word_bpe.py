"""Batch encoding of short texts for lowercasing BPE tokenizers with an end-of-word suffix.

On short texts, the ``tokenizers`` library spends most of its time on per-text preprocessing. This module splits
the batch into words with Arrow and runs the BPE model on long concatenated lines, producing identical token IDs.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from tallyloom.llm import ragged

LINE_BYTES = 4096

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Texts with no match only need lowercasing: Latin and Cyrillic letters, dashes and quotes do not compose
# under NFC. U+0130 needs the full normalizer because it lowercases to two characters.
_NEEDS_NORMALIZER = (
    r"[^\s!-~\xa1-\x{12f}\x{131}-\x{2ff}\x{400}-\x{482}\x{2010}-\x{2027}]"
)
# Arrow and tokenizers may classify these differently: control characters and those missing from Arrow's Unicode tables.
_UNCLASSIFIED_CHAR = r"[^\s\pL\pN\pM\pP\pS\p{Cf}]"


def _bytes_to_unicode() -> np.ndarray:
    """Map each byte to its code point in a byte-level vocabulary, except that all whitespace maps to a space."""
    code_points = np.arange(256, dtype="<u2")
    is_remapped = ~np.isin(
        code_points, [ord(symbol) for symbol in pre_tokenizers.ByteLevel.alphabet()]
    )
    code_points[is_remapped] = 256 + np.arange(is_remapped.sum())
    code_points[: ord("!")] = ord(" ")
    return code_points


_BYTE_TO_UNICODE = _bytes_to_unicode()


def word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a boolean mask of the token IDs that end a word, or None if the tokenizer is unsupported."""
    reference = Tokenizer(tokenizer.model)
    reference.normalizer = normalizers.Sequence(
        [
            normalizers.NFC(),
            normalizers.Replace(Regex(r"\s+"), " "),
            normalizers.Lowercase(),
        ]
    )
    reference.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(_WORD_PATTERN), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    config = json.loads(tokenizer.to_str())
    reference_config = json.loads(reference.to_str())
    vocab = config["model"]["vocab"]
    suffix = config["model"].get("end_of_word_suffix")
    is_supported = (
        all(
            config[step] == reference_config[step]
            for step in ("normalizer", "pre_tokenizer")
        )
        and suffix == "</w>"
        and not config["model"]["continuing_subword_prefix"]
        and not config["model"]["ignore_merges"]
        and all(
            symbol + end in vocab
            for symbol in pre_tokenizers.ByteLevel.alphabet()
            for end in ("", suffix)
        )
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    if not is_supported:
        return None
    mask = np.zeros(max(vocab.values()) + 1, bool)
    mask[[token_id for token, token_id in vocab.items() if token.endswith(suffix)]] = (
        True
    )
    return mask


def _normalize_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Normalize texts to match the tokenizer's normalizer, except for the type and length of whitespace."""
    needs_normalizer = pc.match_substring_regex(texts, _NEEDS_NORMALIZER)
    normalized = [
        tokenizer.normalizer.normalize_str(text)
        for text in texts.filter(needs_normalizer).to_pylist()
    ]
    return pc.replace_with_mask(
        pc.utf8_lower(texts), needs_normalizer, pa.array(normalized, pa.string())
    )


def _apply_bpe_merges(
    tokenizer: Tokenizer, is_word_end: np.ndarray, pre_tokenized: pa.Array
) -> pa.Array:
    """Encode normalized texts as token IDs. Every word must be followed by whitespace."""
    data, offsets = ragged.to_byte_buffer(pre_tokenized)
    code_points = _BYTE_TO_UNICODE[data]
    bpe_tokenizer = Tokenizer(tokenizer.model)
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    ids_by_line = [np.empty(0, "<u4")]
    for start, count in zip(*ragged.find_runs(offsets[:-1] // LINE_BYTES)):
        line = (
            code_points[offsets[start] : offsets[start + count]]
            .tobytes()
            .decode("utf-16-le")
        )
        ids_by_line.append(
            np.array(
                bpe_tokenizer.encode_batch_fast([line], add_special_tokens=False)[
                    0
                ].ids,
                "<u4",
            )
        )
    ids = np.concatenate(ids_by_line)
    is_space = code_points == ord(" ")
    word_offsets = np.searchsorted(
        np.flatnonzero(~is_space[:-1] & is_space[1:]), offsets
    )
    token_offsets = np.append(0, np.flatnonzero(is_word_end[ids]) + 1)[word_offsets]
    return ragged.from_byte_buffer(
        ids.view(np.uint8), token_offsets * ids.itemsize, pa.binary()
    )


def encode_batch(
    tokenizer: Tokenizer, is_word_end: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Encode each text as little-endian uint32 token IDs, given the tokenizer's ``word_end_mask``.

    Returns null for texts with added tokens, control characters or unassigned code points, which need the full tokenizer.
    """
    normalized = _normalize_texts(tokenizer, texts)
    needs_fallback = pc.match_substring_regex(normalized, _UNCLASSIFIED_CHAR)
    if added_patterns := [
        re.escape(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ]:
        needs_fallback = pc.or_(
            needs_fallback, pc.match_substring_regex(texts, "|".join(added_patterns))
        )
    is_supported = pc.invert(needs_fallback)
    pre_tokenized = pc.replace_substring_regex(
        normalized.filter(is_supported), _WORD_PATTERN, r"\0 "
    )
    return pc.replace_with_mask(
        pa.nulls(len(texts), pa.binary()),
        is_supported,
        _apply_bpe_merges(tokenizer, is_word_end, pre_tokenized),
    )
