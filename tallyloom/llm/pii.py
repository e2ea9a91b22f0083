"""PII detection by weak supervision, with no labeled data. Uses only built-in Spark functions.

High-recall patterns extract candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts
the distinct vote patterns across the corpus. From these counts, expectation-maximisation estimates each labeler's
accuracy (Dawid and Skene, 1979), and the resulting soft labels train a logistic regression span classifier.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.documents import doc_id, clean_text
from tallyloom.llm.logistic import fit_logistic, sigmoid
from tallyloom.llm.pii_labelers import ENTITY_TYPES, LABELERS
from tallyloom.sources.scratch import materialize

CONTEXT_LENGTH = 48

# The priors have a pseudo-count of PRIOR_VOTES. Prevalence is capped below 0.5 so spans with no votes lean non-PII.
PRIOR_VOTES = 20
MAX_PREVALENCE = 0.4

_VOTE_COLUMNS = [labeler.name for labeler in LABELERS]
# Classifier features in addition to the entity type and labeler votes.
_SHAPE_FEATURES = {
    "is_grouped": "span RLIKE '[ ().-]'",
    "is_long": "length(span) > 24",
    "follows_colon": r"before RLIKE ':\\s*$'",
}


def _matches(documents: DataFrame) -> DataFrame:
    """Return one row per match of each entity type, with the length of the preceding ``gap``.

    A document with no matches yields a single placeholder row.
    """
    extracted = documents.select(doc_id(), clean_text()).select(
        "*",
        F.monotonically_increasing_id().alias("row_no"),
        F.array(
            *(
                F.regexp_extract_all("text", F.lit(entity.pattern), 0)
                for entity in ENTITY_TYPES
            )
        ).alias("spans"),
    )
    gaps = (
        F.when(F.size(F.col("spans")[i]) > 0, F.split("text", entity.pattern))
        for i, entity in enumerate(ENTITY_TYPES)
    )

    def build_matches(spans: Column, type_id: Column) -> Column:
        def build_match_struct(span: Column, match_idx: Column) -> Column:
            before = F.col("gaps")[type_id][match_idx]
            after = F.col("gaps")[type_id][match_idx + 1]
            return F.struct(
                type_id.alias("kind"),
                match_idx.alias("number"),
                span.alias("span"),
                F.length(before).alias("gap"),
                F.right(before, F.lit(CONTEXT_LENGTH)).alias("before"),
                F.left(after, F.lit(1)).alias("after"),
            )

        return F.transform(spans, build_match_struct)

    matches = F.flatten(F.transform("spans", build_matches))
    return extracted.withColumn("gaps", F.array(*gaps)).select(
        "row_no", "doc_id", F.inline_outer(matches)
    )


def label_candidates(documents: DataFrame) -> DataFrame:
    """Materialize one row per candidate span with its votes and shape features, plus one per document with no spans."""
    votes = (
        F.coalesce(
            *(
                F.when(F.col("kind") == i, labeler.vote(entity))
                for i, entity in enumerate(ENTITY_TYPES)
            )
        )
        for labeler in LABELERS
    )
    return materialize(
        _matches(documents).select(
            *("row_no", "doc_id", "kind", "number", "gap"),
            F.length("span").alias("length"),
            *(vote.alias(name) for name, vote in zip(_VOTE_COLUMNS, votes)),
            *(
                F.expr(expr).cast("int").alias(name)
                for name, expr in _SHAPE_FEATURES.items()
            ),
        )
    )


def estimate_labeler_accuracies(
    type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each vote pattern's posterior probability of being PII, using EM."""
    prior_accuracy = np.array([labeler.assumed_accuracy for labeler in LABELERS])
    accuracy = prior_accuracy
    prevalence = np.full(len(ENTITY_TYPES), MAX_PREVALENCE)
    while True:
        posterior = sigmoid(
            np.log(prevalence / (1 - prevalence))[type_ids]
            + votes @ np.log(accuracy / (1 - accuracy))
        )
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        new_accuracy = np.maximum(
            (expected_correct + PRIOR_VOTES * prior_accuracy)
            / (counts @ np.abs(votes) + PRIOR_VOTES),
            0.5,
        )
        pii_counts, total_counts = (
            np.bincount(type_ids, weights, len(ENTITY_TYPES))
            for weights in (counts * posterior, counts)
        )
        pii_rate = (pii_counts + PRIOR_VOTES * MAX_PREVALENCE) / (
            total_counts + PRIOR_VOTES
        )
        new_prevalence = np.minimum(pii_rate, MAX_PREVALENCE)
        if (
            max(
                np.abs(new_accuracy - accuracy).max(),
                np.abs(new_prevalence - prevalence).max(),
            )
            < 1e-7
        ):
            return accuracy, posterior
        accuracy = new_accuracy
        prevalence = new_prevalence


@dataclass(frozen=True)
class SpanClassifier:
    accuracies: dict[str, float]
    kind_weights: list[float]
    feature_weights: dict[str, float]

    def probability(self) -> Column:
        """Return the probability that a candidate span is PII."""
        terms = (weight * F.col(name) for name, weight in self.feature_weights.items())
        return 1 / (1 + F.exp(-sum(terms, F.get(F.lit(self.kind_weights), "kind"))))


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit on all candidates. Collects one row per combination of entity type, votes and shape (at most 5,832)."""
    feature_cols = [*_VOTE_COLUMNS, *_SHAPE_FEATURES]
    pattern_rows = (
        candidates.filter("kind IS NOT NULL")
        .groupBy("kind", *feature_cols)
        .count()
        .collect()
    )
    patterns = np.array(sorted(pattern_rows), np.int64).reshape(
        -1, len(feature_cols) + 2
    )
    type_ids = patterns[:, 0]
    features = patterns[:, 1:-1]
    counts = patterns[:, -1]
    accuracy, posterior = estimate_labeler_accuracies(
        type_ids, features[:, : len(_VOTE_COLUMNS)], counts
    )
    design_matrix = np.hstack([np.eye(len(ENTITY_TYPES))[type_ids], features])
    weights = fit_logistic(
        design_matrix,
        counts * posterior,
        counts,
        np.zeros(design_matrix.shape[1]),
        penalty=0.01,
    ).tolist()
    feature_weights = dict(zip(feature_cols, weights[len(ENTITY_TYPES) :]))
    return SpanClassifier(
        dict(zip(_VOTE_COLUMNS, accuracy.tolist())),
        weights[: len(ENTITY_TYPES)],
        feature_weights,
    )


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id`` and its PII ``spans``, sorted by start, then ``ENTITY_TYPES`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's ``probability``,
    and an ``is_certain`` flag. Well-formed email addresses, IP addresses, card numbers and international phone
    numbers are certain and always reported. Other spans are reported if their probability exceeds 0.5 and they
    do not overlap an ``is_certain`` span.

    Null and empty texts have no spans. Rows with null or duplicate ids each get their own result. Only candidate
    positions and votes are shuffled, never text.
    """
    candidates = label_candidates(documents)
    doc_window = Window.partitionBy("row_no")
    type_window = Window.partitionBy("row_no", "kind").orderBy("number")
    start_window = doc_window.orderBy("start", "kind")
    is_certain = F.get(
        F.lit([entity.is_certain for entity in ENTITY_TYPES]), "kind"
    ) & (F.col("form") == 1)
    scored = (
        candidates.repartition("row_no")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(type_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumns(
            {
                "probability": fit_span_classifier(candidates).probability(),
                "is_certain": is_certain,
            }
        )
    )
    prev_certain_end = F.max(F.when(F.col("is_certain"), F.col("end"))).over(
        start_window
    )
    next_certain_start = F.min(F.when(F.col("is_certain"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_certain_end > F.col("start")) | (next_certain_start < F.col("end")),
        F.lit(False),
    )
    is_reported = F.col("is_certain") | ((F.col("probability") > 0.5) & ~overlaps)
    span = F.when(
        is_reported, F.struct("start", "kind", "end", "probability", "is_certain")
    )
    type_names = F.lit([entity.name for entity in ENTITY_TYPES])
    spans = F.transform(
        F.sort_array(F.collect_list("span")),
        lambda x: x.withField("kind", type_names[x["kind"]]),
    )
    return (
        scored.withColumn("span", span)
        .groupBy("row_no", "doc_id")
        .agg(spans.alias("spans"))
        .drop("row_no")
    )
