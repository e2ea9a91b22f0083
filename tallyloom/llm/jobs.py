"""Corpus jobs, each applying one operator with its production settings to a directory of ``<table>.parquet`` tables.

Jobs return digests of texts and token ids so that runs can be compared. Call the operators directly to get the
full texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.documents import clean_text
from tallyloom.llm.embedding_dedup import find_similar_vectors
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.line_dedup import drop_repeated_lines
from tallyloom.llm.mixing import MixPlan, mix_sources
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.packing import pack_into_pieces
from tallyloom.llm.pii import find_personal_data
from tallyloom.llm.pii_labelers import ENTITY_TYPES
from tallyloom.llm.sharding import assign_shards
from tallyloom.llm.token_counts import count_tokens
from tallyloom.llm.toxicity import ToxicityFit, fit_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
COPY_TO_KEEP = "largest"
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _resolve_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with a checksum of their token ids."""
    pieces = pack_into_pieces(
        documents,
        _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    position_cols = ("doc_tokens", "sequence_id", "offset", "doc_offset")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        *position_cols,
        "ids",
    )


def build_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return mix_sources(documents, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityFit:
    """Train the toxicity model on the labels in ``data_dir``, excluding the holdout set, and score the documents."""
    labels = read_corpus_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~_is_held_out()))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return build_training_pieces(
        read_corpus_table(spark, data_dir), tokenizer_dir
    ).drop("ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep=COPY_TO_KEEP
    ).drop("row_key")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length ``limit``."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir),
        _resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = find_personal_data(read_corpus_table(spark, data_dir))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["is_certain"])
    ).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.is_certain
        ),
        F.sha2(format_spans(F.col("certain")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at a cosine similarity of at least 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents = read_corpus_table(spark, data_dir)
    predicted = (F.col("score") >= threshold).cast("int")
    scores = train_toxicity_model(documents, data_dir).scores
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one requires reassignment."""
    with_checksums = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", F.crc32(clean_text()).alias("text_crc32")
    )
    return assign_shards(with_checksums, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word shingle similarity >= 0.8) and whether it is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_corpus_table(spark, data_dir)).usage()


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a digest of the remaining text."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
