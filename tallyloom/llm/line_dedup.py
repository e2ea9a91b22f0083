"""Cross-document line deduplication for boilerplate such as menus and licence notices. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import (
    ascii_lower,
    doc_id,
    fingerprint,
    join_on_row_key,
    row_key,
    clean_text,
)
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import materialize, scratch_tables

_TRIM_CHARS = " \t\n\x0b\x0c\r"


def _split_lines() -> Column:
    return F.split(clean_text(), "\n")


def _find_positions_to_drop(
    documents: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    """Return a materialized table of each affected document's ``row_key`` and line positions to drop (``dropped``)."""
    line_hashes = (
        documents.select(doc_id(), row_key(), _split_lines().alias("lines"))
        .select(
            "doc_id", "row_key", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(_TRIM_CHARS)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumn("line", fingerprint("line"))
    )
    with scratch_tables(documents.sparkSession) as store:
        lines = store(line_hashes)
        line_doc_pairs = lines.select("line", "doc_id").distinct()
        line_stats = line_doc_pairs.groupBy("line").agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        repeated_lines = store(
            line_stats.filter(F.col("documents") >= min_documents).drop("documents")
        )
        lines_to_drop = skew_aware_join(
            lines, repeated_lines, ["line"], "inner", ["row_key"]
        ).filter("NOT doc_id <=> keeper")
        return materialize(
            lines_to_drop.groupBy("row_key").agg(
                F.collect_set("position").alias("dropped")
            )
        )


def drop_repeated_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove repeated lines from ``text``, adding the original (``n_lines``) and removed (``n_dropped``) line counts.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII letters.
    A line of at least ``min_length`` characters that appears in at least ``min_documents`` documents is kept
    only in the document with the largest ID, which retains all of its occurrences.

    A null or empty text counts as one empty line, and a text with every line removed becomes empty. Rows with
    the same ID count as one document, as do all rows with a null ID, which sorts lowest. Only line hashes are
    shuffled, unless the table of lines to drop is too large to broadcast, in which case texts are shuffled once.
    """
    drop_positions = _find_positions_to_drop(documents, min_length, min_documents)
    split_documents = (
        join_on_row_key(documents, drop_positions, "left")
        .select(
            "row",
            "row.text",
            F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
        )
        .withColumn("lines", _split_lines())
    )
    keep_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(keep_positions, lambda position: F.col("lines")[position]), "\n"
    )
    updated_row = (
        F.col("row")
        .withField("text", deduplicated_text)
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_dropped", F.size("dropped").cast("long"))
    )
    return split_documents.select(updated_row.alias("row")).select("row.*")
