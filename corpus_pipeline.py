"""Filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

import sys
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.cli import run_command
from tallyloom.llm import jobs
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.toxicity import drop_toxic
from tallyloom.sources.scratch import scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``. Keep all if there are no toxic labels."""
    return drop_toxic(
        docs, jobs.train_toxicity_model(docs, sf_dir).scores, jobs.TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep=jobs.COPY_TO_KEEP)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or upsample documents so that each source has its target share of the word count.

    Upsampled documents keep their ids. Texts with no words are dropped, and null counts as a separate source.
    """
    mixed = jobs.build_training_mix(docs).mixed_documents()
    return (
        mixed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the tokens of all rows, including repeats, into sequence segments. Null text is treated as empty."""
    return jobs.build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input ``documents`` table, materializing each result in shared scratch storage."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its tokens, so its result does not depend on the upstream scratch tables.
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    sys.exit(
        run_command(ArgumentParser(description=__doc__), {"run": run}, {}, sys.argv[1:])
    )
