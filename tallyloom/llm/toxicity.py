"""Toxicity scoring using the per-word log-likelihood ratio between toxic and non-toxic language models."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.documents import (
    doc_id,
    filter_kept_documents,
    row_key,
    short_lived_shuffles,
    small_arrow_batches,
    clean_text,
)
from tallyloom.llm.kneser_ney import fit_model_pair
from tallyloom.llm.likelihood_ratio import (
    MAX_BROADCAST_WEIGHTS,
    LikelihoodRatio,
    build_likelihood_ratio,
)
from tallyloom.llm.logistic import fit_logistic
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import scratch_tables

# Added to each document's word count so that one unusual word cannot dominate the score of a very short text.
SMOOTHING_WORDS = 50

# Calibration is a logistic regression on asinh(ratio / scale), which limits the influence of outliers.
_RATIO_SCALE = 0.05
_PRIOR_CALIBRATION = (-2.0, 2.0)


def _compute_raw_scores(documents: DataFrame, ratio: LikelihoodRatio) -> DataFrame:
    """Compute each document's uncalibrated score (``leaning``), which increases with its per-word log-likelihood ratio."""
    log_ratio_per_word = F.col("log_ratio") / (F.col("words") + SMOOTHING_WORDS)
    log_ratios = ratio.compare(documents.select(doc_id(), row_key(), clean_text()))
    return log_ratios.withColumn("leaning", F.asinh(log_ratio_per_word / _RATIO_SCALE))


@dataclass(frozen=True)
class ToxicityModel:
    ratio: LikelihoodRatio
    intercept: float
    slope: float

    def calibrated(self, raw_scores: DataFrame) -> DataFrame:
        log_odds = self.intercept + self.slope * F.col("leaning")
        return raw_scores.select(
            "doc_id", "row_key", (1 / (1 + F.exp(-log_odds))).alias("score")
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``row_key`` and ``score`` (the probability of being toxic) for each document.

        Each score depends only on the document's full text. Texts with no words, including null and empty
        ones, are scored as equally likely under both models. Document text is never shuffled.
        """
        return self.calibrated(_compute_raw_scores(documents, self.ratio))


class ToxicityFit(NamedTuple):
    model: ToxicityModel
    # The result of ``model.score`` on all input documents, both labelled and unlabelled.
    scores: DataFrame


def _fit_calibration(labelled_scores: DataFrame) -> list[float]:
    """Fit the intercept and slope. Raw scores are binned to 0.01, so at most a few thousand rows are collected."""
    bins = (
        labelled_scores.groupBy(F.round("leaning", 2))
        .agg(F.sum("toxic"), F.count("*"))
        .collect()
    )
    bin_scores, toxic_counts, total_counts = (
        np.array(sorted(bins), float).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones(len(bin_scores)), bin_scores])
    return fit_logistic(
        features, toxic_counts, total_counts, np.array(_PRIOR_CALIBRATION), penalty=0.1
    ).tolist()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_broadcast_weights: int = MAX_BROADCAST_WEIGHTS,
) -> ToxicityFit:
    """Train on the documents that have a ``toxic`` label in ``labels`` (joined on ``doc_id``), then score all documents.

    Model size grows with the training set. Up to ``max_broadcast_weights`` weights are broadcast and the rest
    are joined, which does not affect scores. Null labels and IDs are ignored, and a document with multiple labels
    is toxic if any of them is. If there are no toxic examples, no document is scored as toxic.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    spark = documents.sparkSession
    with scratch_tables(spark) as materializer, small_arrow_batches(
        spark
    ), short_lived_shuffles(spark):
        doc_labels = materializer(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        examples = skew_aware_join(
            documents.select(doc_id(), clean_text()),
            doc_labels,
            ["doc_id"],
            "inner",
            ["text"],
        )
        with scratch_tables(spark) as counts_materializer:
            ratio = build_likelihood_ratio(
                fit_model_pair(examples, counts_materializer), max_broadcast_weights
            )
        raw_scores = _compute_raw_scores(documents, ratio)
        # The models differ only where many contexts agree, so the training set can be reused for calibration.
        model = ToxicityModel(
            ratio,
            *_fit_calibration(
                skew_aware_join(
                    raw_scores, doc_labels, ["doc_id"], "inner", ["row_key"]
                )
            )
        )
    return ToxicityFit(model, model.calibrated(raw_scores))


def drop_toxic(documents: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Drop documents that score at or above ``threshold``, preserving all columns."""
    return filter_kept_documents(
        documents,
        scores.filter(F.col("score") >= threshold).withColumn("kept", F.lit(False)),
    )
