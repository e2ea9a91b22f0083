"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
"""

import os
from collections.abc import Iterator
from itertools import batched
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyloom.llm import ragged
from tallyloom.llm.chunks import Chunks, cut_into_chunks
from tallyloom.llm.documents import doc_id, small_arrow_batches, clean_text
from tallyloom.llm.prefix_sums import (
    LOCAL_OFFSETS_SCHEMA,
    add_local_offsets,
    with_global_offsets,
)
from tallyloom.llm.word_bpe import encode_batch, word_end_mask
from tallyloom.sources.scratch import materialize

ID_BYTES = 4
BATCH_BYTES = 2**20

# Limits on each Python worker's token id cache (entries and characters per chunk), about 60 MB in total.
MAX_CACHED_CHUNKS = 340_000
MAX_CACHED_CHUNK_LENGTH = 32

# Covers every type of chunk boundary, next to characters that tokenizers tend to merge across them.
_PROBE_TEXT = "It's one,two; Three.\n\n  Four!? 5 678 é\nx.y:z  (a) ...\n \n\tfin \n"


def _ids_to_bytes(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encoded_batches = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, 1024)
    )
    return [
        _ids_to_bytes(encoding.ids) for batch in encoded_batches for encoding in batch
    ]


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether encoding a text chunk by chunk gives the same token ids as encoding it whole."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = _PROBE_TEXT + "".join(f"a {token}  b{token}." for token in added_tokens)
    chunks = cut_into_chunks(pa.array([probe]))
    ordered_chunks = chunks.distinct.take(chunks.sequence).to_pylist()
    return [b"".join(_encode(tokenizer, ordered_chunks))] == _encode(tokenizer, [probe])


def _as_single_chunks(texts: pa.Array) -> Chunks:
    return Chunks(texts, np.arange(len(texts)), np.ones(len(texts), np.int64))


def _encode_chunks(
    chunks: pa.Array, tokenizer: Tokenizer, is_word_end: np.ndarray | None
) -> pa.Array:
    """Return each chunk's token ids, falling back to individual encoding for chunks that cannot be encoded together."""
    ids = (
        pa.nulls(len(chunks), pa.binary())
        if is_word_end is None
        else encode_batch(tokenizer, is_word_end, chunks)
    )
    is_missing = ids.is_null()
    return pc.replace_with_mask(
        ids,
        is_missing,
        pa.array(
            _encode(tokenizer, chunks.filter(is_missing).to_pylist()), pa.binary()
        ),
    )


def _encode_texts(
    chunks: Chunks,
    tokenizer: Tokenizer,
    is_word_end: np.ndarray | None,
    cache: dict[str, bytes],
    eos_id: int,
) -> pa.Array:
    """Return each text's token ids with ``eos_id`` appended."""
    unique_chunks = chunks.distinct.to_numpy(zero_copy_only=False)
    cached_ids = pa.array(
        [*map(cache.get, unique_chunks), _ids_to_bytes([eos_id])], pa.binary()
    )
    miss_indices = pc.indices_nonzero(cached_ids.is_null()).to_numpy()
    new_chunks = chunks.distinct.take(miss_indices)
    new_ids = _encode_chunks(new_chunks, tokenizer, is_word_end)
    to_cache = np.flatnonzero(
        pc.utf8_length(new_chunks).to_numpy() <= MAX_CACHED_CHUNK_LENGTH
    )[: MAX_CACHED_CHUNKS - len(cache)]
    cache.update(
        zip(
            unique_chunks[miss_indices[to_cache]],
            new_ids.take(to_cache).to_numpy(zero_copy_only=False),
        )
    )
    indices_with_eos = np.insert(
        chunks.sequence, np.cumsum(chunks.per_text), len(unique_chunks)
    )
    data, offsets = ragged.to_byte_buffer(
        pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids).take(
            indices_with_eos
        )
    )
    return ragged.from_byte_buffer(
        data, offsets[ragged.lengths_to_offsets(chunks.per_text + 1)], pa.binary()
    )


def _build_token_stream(
    documents: DataFrame, tokenizer_path: str, eos_id: int
) -> DataFrame:
    """Return each document's token ``ids``, token count (``size``) and global token ``offset``."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    chunk_texts = (
        cut_into_chunks if _supports_chunked_encoding(tokenizer) else _as_single_chunks
    )
    # Each worker unpickles a broadcast only once, so the cache is reused across its tasks.
    worker_state = documents.sparkSession.sparkContext.broadcast(
        (tokenizer, word_end_mask(tokenizer), {})
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _encode_texts(chunk_texts(batch["text"]), *worker_state.value, eos_id)
        token_counts = np.diff(ragged.to_byte_buffer(ids)[1]) // ID_BYTES
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "size": token_counts}
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A task has one core, but by default tokenizers starts a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return add_local_offsets(
            map(tokenize_batch, ragged.split_batches(batches, BATCH_BYTES))
        )

    schema = f"doc_id long, ids binary, size long, {LOCAL_OFFSETS_SCHEMA}"
    with small_arrow_batches(documents.sparkSession):
        return with_global_offsets(
            materialize(
                documents.select(doc_id(), clean_text()).mapInArrow(
                    tokenize_partition, schema
                )
            )
        )


def pack_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per piece (the slice of a document within one sequence), without shuffling token data.

    A piece holds ``length`` token ``ids``, beginning at ``start`` in document ``doc_id`` (which has ``doc_tokens``
    tokens) and at ``offset`` in sequence ``sequence_id``. All sequences but the last are full.

    Documents stay in partition order and each ends with ``eos_id``, so a null or empty text yields only that
    token. Long texts span multiple sequences. Rows with null or duplicate ids are packed normally and can be
    distinguished by ``doc_offset``, the global offset of the row's first token.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    sequence_ids = F.expr(
        f"sequence(offset DIV {sequence_length}, (offset + size - 1) DIV {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length
    piece_start = F.greatest(doc_start, sequence_start)
    length = F.least(doc_end, sequence_start + sequence_length) - piece_start
    ids = F.substring(
        "ids",
        ((piece_start - doc_start) * ID_BYTES + 1).cast("int"),
        (length * ID_BYTES).cast("int"),
    )
    return (
        _build_token_stream(documents, tokenizer_path, eos_id)
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            (piece_start - doc_start).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            F.col("size").alias("doc_tokens"),
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            doc_start.alias("doc_offset"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Combine pieces into one row per sequence with ``sequence_id``, padded ``ids`` and document ``boundaries``."""
    boundary_cols = ("offset", "doc_id", "start", "length")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(*boundary_cols, "ids"))).alias("all")
    )
    ids = F.aggregate("all", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"]))
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * ID_BYTES, F.lit(_ids_to_bytes([pad_id]))).alias(
            "ids"
        ),
        F.transform("all", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
