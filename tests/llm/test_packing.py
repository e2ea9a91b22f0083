"""Test that sequence packing round-trips the token IDs produced by the tokenizers library."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from tallyloom.llm import jobs, packing
from tallyloom.llm.chunks import cut_into_chunks
from tallyloom.llm.packing import (
    _encode_chunks,
    _supports_chunked_encoding,
    assemble_sequences,
    pack_into_pieces,
)
from tallyloom.llm.word_bpe import word_end_mask
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, read_corpus_rows
from tests.llm.test_token_counts import TEXTS


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}")


@pytest.fixture(scope="module")
def ends_word(library) -> np.ndarray:
    return word_end_mask(library)


def reference_token_ids(library: Tokenizer, text: str | None) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def assert_round_trip(
    pieces: list, rows: list[tuple], library: Tokenizer, sequence_length: int
) -> None:
    """Assert that the pieces fill the sequences contiguously and reassemble into each document's token IDs."""
    ids_by_doc, global_offset = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = ids_by_doc[piece.doc_offset, piece.doc_id, piece.doc_tokens]
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert (
            piece.start == len(ids)
            and 0
            < piece.length
            == len(piece.ids) // 4
            <= sequence_length - piece.offset
        )
        ids += unpacked(piece.ids)
        global_offset += piece.length
    expected = [
        (row[0], len(ids := [*reference_token_ids(library, row[1]), 1]), ids)
        for row in rows
    ]
    assert_same_rows(
        [
            (doc_id, num_tokens, ids)
            for (_, doc_id, num_tokens), ids in ids_by_doc.items()
        ],
        expected,
    )


def assert_encoding_matches_reference(
    texts: list[str], library: Tokenizer, ends_word: np.ndarray | None
) -> None:
    encoded = _encode_chunks(
        pa.array(texts, pa.string()), library, ends_word
    ).to_pylist()
    assert list(map(unpacked, encoded)) == [
        reference_token_ids(library, text) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_chunked_encoding_matches_whole_text_encoding(library, texts):
    chunks = cut_into_chunks(pa.array(texts, pa.string()))
    chunk_iter = iter(chunks.distinct.take(chunks.sequence).to_pylist())
    for text, count in zip(texts, chunks.per_text):
        assert [
            token
            for _ in range(count)
            for token in reference_token_ids(library, next(chunk_iter))
        ] == reference_token_ids(library, text)


@settings(max_examples=100, deadline=None)
@given(texts=TEXTS)
def test_batch_encoding_matches_per_text_encoding(library, ends_word, texts):
    assert_encoding_matches_reference(texts, library, ends_word)


def test_lowercasing_and_pre_tokenization_match_reference(library, ends_word):
    characters = map(
        chr, [*range(0x2100), *range(0x2100, 0xD800, 7), *range(0xE000, 0x20000, 31)]
    )
    texts = [f"{char}A{char}{char}1{char}!{char}'S {char}" for char in characters]
    assert_encoding_matches_reference(
        [*texts, "", " ", "<|ENDOFTEXT|>", "a<|endoftext|>b", "a</w>b"],
        library,
        ends_word,
    )


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
        lambda tokenizer: tokenizer.add_tokens(["ork"]),
    ],
    ids=["keeps case", "splits elsewhere", "adds a normalised token"],
)
def test_encoding_matches_reference_with_custom_preprocessing(library, change):
    change(custom_tokenizer := Tokenizer.from_str(library.to_str()))
    assert_encoding_matches_reference(
        ["NEW YORK's", " 123", " été"],
        custom_tokenizer,
        word_end_mask(custom_tokenizer),
    )


def test_only_special_chunks_are_encoded_individually(spark, library, monkeypatch):
    fallback_count = spark.sparkContext.accumulator(0)
    original_encode = packing._encode

    def encode_and_count(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
        fallback_count.add(sum("Rare" in text for text in texts))
        return original_encode(tokenizer, texts)

    monkeypatch.setattr(packing, "_encode", encode_and_count)
    rows = [
        (doc_id, f"Rare{doc_id} (Rare-É{doc_id}) Rare漢{doc_id}'s")
        for doc_id in range(500)
    ]
    rows.append((500, "Rare<|endoftext|> Rare\x00"))
    assert_round_trip(
        jobs.build_training_pieces(documents(spark, rows)).collect(),
        rows,
        library,
        2048,
    )
    assert fallback_count.value == 2


def test_every_token_belongs_to_exactly_one_piece(spark, library, corpus_dir):
    pieces = jobs.build_training_pieces(
        jobs.read_corpus_table(spark, corpus_dir).repartition(3)
    ).collect()
    assert_round_trip(pieces, read_corpus_rows(corpus_dir), library, 2048)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)


@pytest.mark.parametrize("sequence_length", [1, 7])
def test_documents_can_end_on_sequence_boundary(
    spark, library, tokenizer_dir, sequence_length
):
    rows = [(doc_id, "a b c d e f") for doc_id in range(9)]
    path = f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}"
    pieces = pack_into_pieces(
        documents(spark, rows, partitions=12), path, 1, sequence_length
    ).collect()
    assert_round_trip(pieces, rows, library, sequence_length)


def test_multi_word_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    phrase_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "<end>": 1, "new york": 2, "two": 3}, unk_token="?")
    )
    phrase_tokenizer.pre_tokenizer = pre_tokenizers.Split("/", "removed")
    phrase_tokenizer.save(path := str(tmp_path / "phrases.json"))
    rows = [(1, "new york/two/new york"), (2, None)]
    assert_round_trip(
        pack_into_pieces(documents(spark, rows), path, 1, 3).collect(),
        rows,
        phrase_tokenizer,
        3,
    )


def test_multi_word_added_token_disables_chunked_encoding(library):
    extended_tokenizer = Tokenizer.from_str(library.to_str())
    extended_tokenizer.add_tokens(["new york"])
    assert _supports_chunked_encoding(library) and not _supports_chunked_encoding(
        extended_tokenizer
    )


def test_assembled_sequences_are_padded_and_record_document_boundaries(
    spark, tokenizer_dir
):
    rows = [(doc_id, generate_text(doc_id, 5 + 9 * doc_id)) for doc_id in range(8)]
    pieces_df = pack_into_pieces(
        documents(spark, rows), f"{tokenizer_dir}/{jobs.COUNTING_TOKENIZER}", 50256, 64
    )
    sorted_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    token_stream = [token for piece in sorted_pieces for token in unpacked(piece.ids)]
    sequences = (
        assemble_sequences(pieces_df, pad_id=70_000, sequence_length=64)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token for sequence in sequences for token in unpacked(sequence.ids)
    ] == token_stream + [70_000] * (-len(token_stream) % 64)
    boundaries = [
        tuple(boundary) for sequence in sequences for boundary in sequence.boundaries
    ]
    assert boundaries == [
        (piece.offset, piece.doc_id, piece.start, piece.length)
        for piece in sorted_pieces
    ]
