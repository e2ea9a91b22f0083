"""Interpolated Kneser-Ney language models for two classes: ordinary and toxic text.

Each model backs off from bigrams to unigram continuation counts, then to stems, and finally to a uniform
distribution. An n-gram uses class-specific counts only if it has a statistically significant association with the
toxic class. Rare and neutral n-grams use counts pooled across both classes and receive the same share of the backoff
mass in each, so they cancel out exactly in the likelihood ratio.

The models are DataFrames fitted on the full training set, and they grow with it. Only totals are collected.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_columns
from tallyloom.llm import ragged
from tallyloom.llm.words import BATCH_BYTES, tokenize_words, letters_and_digits
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import Materializer

DISCOUNT = 0.75
STEM_LENGTH = 5

# A word ID is the hash of the word's stem, followed by a short hash of its full spelling.
STEM_BITS, SPELLING_BITS = 32, 16
TEXT_START = 0

# An n-gram is toxic-associated if a G-test at this threshold puts its odds above this multiple of the baseline odds.
TOXIC_ODDS_RATIO = 3
SIGNIFICANCE_THRESHOLD = 10.83

# N-grams below this count always back off.
MIN_COUNT = 3


def word_ids(
    texts: pa.Array, word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of all words in order, and the word count of each text."""
    words = tokenize_words(texts, word_char_mask)
    ids = words.hashes(STEM_LENGTH) >> (
        64 - STEM_BITS
    ) << SPELLING_BITS | words.hashes() & (2**SPELLING_BITS - 1)
    return ids.view(np.int64), words.per_text


def lag_within_text(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one position within each text, using ``fill_value`` for the first position."""
    shifted = np.roll(values, 1)
    shifted[ragged.lengths_to_offsets(lengths)[:-1][lengths > 0]] = fill_value
    return shifted


class ModelPair(NamedTuple):
    """The ordinary and toxic models. Each entry has its ``occurrences`` and two structs with ``ordinary`` and
    ``toxic`` fields: its ``probability``, and the ``fallback`` that would apply without the entry. Unless a stem,
    word or bigram is toxic-associated (``leans``), the ratio of the two is the same in both classes.
    """

    # Per-class probability of a word with an out-of-vocabulary stem.
    unknown: dict[str, float]
    # Probability of a single out-of-vocabulary word, keyed by its ``stem``.
    stems: DataFrame
    # Unigram probability, used after an unknown context, keyed by ``word``.
    words: DataFrame
    # Backoff weight, keyed by ``context`` (the preceding word).
    contexts: DataFrame
    # Bigram probability of ``word`` given ``context``.
    pairs: DataFrame


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Count each (``context``, ``word``) bigram per class.

    ``settings`` uses a 64-bit bitmap to approximate the number of distinct words preceding the bigram in toxic
    texts, so a heavily duplicated passage counts only once. Near saturation, the raw toxic count is used instead.
    """
    word_char_mask = letters_and_digits()

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.split_batches(batches, BATCH_BYTES):
            words, lengths = word_ids(batch["text"], word_char_mask)
            contexts = lag_within_text(words, lengths, TEXT_START)
            toxic = np.repeat(batch["toxic"].to_numpy(), lengths)
            bit_index = (lag_within_text(contexts, lengths, TEXT_START) & 63).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "context": contexts,
                    "word": words,
                    "toxic": toxic,
                    "setting": bit_index,
                }
            )

    bigrams = examples.select("text", "toxic").mapInArrow(
        extract_bigrams, "context long, word long, toxic int, setting int"
    )
    distinct_predecessors = F.expr(
        "bit_count(bit_or(shiftleft(bigint(toxic), setting)))"
    )
    return bigrams.groupBy("context", "word").agg(
        F.expr("sum(1 - toxic) AS ordinary"),
        F.expr("sum(toxic) AS toxic"),
        F.when(distinct_predecessors < 60, distinct_predecessors)
        .otherwise(F.sum("toxic"))
        .alias("settings"),
    )


def _count_unigrams(bigram_counts: DataFrame) -> DataFrame:
    """Compute each word's per-class continuation counts and its frequency as a context (``followed``)."""
    as_word = "named_struct('word', word, 'ordinary', least(ordinary, 1), 'toxic', least(toxic, 1), 'followed', 0L)"
    as_context = "named_struct('word', context, 'ordinary', 0L, 'toxic', 0L, 'followed', ordinary + toxic)"
    exploded = bigram_counts.selectExpr(f"inline(array({as_word}, {as_context}))")
    return exploded.groupBy("word").agg(*sum_columns("ordinary", "toxic", "followed"))


class _ClassTotals(NamedTuple):
    ordinary: int
    toxic: int

    @classmethod
    def of(cls, counts: DataFrame) -> Self:
        return cls(
            *(total or 0 for total in counts.groupBy().sum(*cls._fields).first())
        )

    @property
    def toxic_share(self) -> float:
        return (self.toxic + 1) / (sum(self) + 2)


def _has_toxic_association(toxic_count: Column, totals: _ClassTotals) -> Column:
    odds = TOXIC_ODDS_RATIO * totals.toxic_share / (1 - totals.toxic_share)
    total = toxic_count + F.col("ordinary")
    expected_toxic = total * odds / (1 + odds)

    def g_test_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0.0)

    g_statistic = g_test_term(toxic_count, expected_toxic) + g_test_term(
        F.col("ordinary"), total - expected_toxic
    )
    return (toxic_count > expected_toxic) & (g_statistic >= SIGNIFICANCE_THRESHOLD)


def _struct_by_class(value_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(value_fn(label).alias(label) for label in _ClassTotals._fields))


def _pooled_count() -> Column:
    return F.col("ordinary") + F.col("toxic")


def _filter_by_min_count(counts: DataFrame, occurrences: Column) -> DataFrame:
    return counts.withColumn("occurrences", occurrences).filter(
        F.col("occurrences") >= MIN_COUNT
    )


def _apply_discount(counts: DataFrame, totals: _ClassTotals) -> DataFrame:
    """Add the discounted per-class counts (``kept``) and the discounted pooled count (``shared_kept``).

    Toxic-associated entries use the class count rescaled to the pooled total, plus one. Others use the pooled count.
    """
    class_priors = {"ordinary": 1 - totals.toxic_share, "toxic": totals.toxic_share}

    def effective_count(label: str) -> Column:
        return F.when(F.col("leans"), F.col(label) / class_priors[label] + 1).otherwise(
            _pooled_count()
        )

    def discount(count: Column) -> Column:
        return F.greatest(count - DISCOUNT, F.lit(0.0))

    return counts.withColumns(
        {
            "kept": _struct_by_class(lambda label: discount(effective_count(label))),
            "shared_kept": discount(_pooled_count()),
        }
    )


def _sum_discounted_counts(discounted: DataFrame, *keys: str) -> DataFrame:
    def sum_or_zero(counts: Column) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0.0))

    class_sums = _struct_by_class(lambda label: sum_or_zero(F.col("kept")[label]))
    return discounted.groupBy(*keys).agg(
        class_sums.alias("kept"), sum_or_zero(F.col("shared_kept")).alias("shared_kept")
    )


def _total_and_backoff_mass(
    pooled_total: Column, lower_order_scale: dict[str, float]
) -> tuple[Column, Column]:
    """Return the per-class ``total`` count and backoff weight (``left``) for a group of aggregated entries.

    The backoff mass is pooled: the discounts plus the counts of n-grams too rare to have an entry. Each class scales
    it by the ratio of its lower-order total to the pooled total, which cancels the lower order's normalization.
    """

    def backoff_mass(label: str) -> Column:
        return (pooled_total - F.col("shared_kept")) * lower_order_scale[label]

    def total(label: str) -> Column:
        return F.col("kept")[label] + backoff_mass(label)

    return _struct_by_class(total).alias("total"), _struct_by_class(
        lambda label: backoff_mass(label) / total(label)
    ).alias("left")


class _LowerOrderModels(NamedTuple):
    unknown: dict[str, float]
    stems: DataFrame
    words: DataFrame
    # Ratio of each class's unigram total to the pooled total.
    scale: dict[str, float]


def _fit_lower_orders(word_counts: DataFrame, store: Materializer) -> _LowerOrderModels:
    """Fit the out-of-vocabulary, stem and unigram levels. A word is also toxic-associated if its stem is."""
    word_counts = word_counts.withColumn("stem", F.shiftright("word", SPELLING_BITS))
    stem_counts = store(
        word_counts.groupBy("stem").agg(*sum_columns(*_ClassTotals._fields))
    )
    continuation_totals = _ClassTotals.of(stem_counts)
    is_toxic_associated = _has_toxic_association(F.col("toxic"), continuation_totals)

    stems = _apply_discount(
        store(
            _filter_by_min_count(stem_counts, _pooled_count()).withColumn(
                "leans", is_toxic_associated
            )
        ),
        continuation_totals,
    )
    stem_lookup = stems.selectExpr("stem", "leans AS stem_leans", "kept AS stem_kept")
    words = skew_aware_join(
        _filter_by_min_count(word_counts, F.greatest(_pooled_count(), "followed")),
        stem_lookup,
        ["stem"],
        "left",
        ["word"],
    )
    words = words.withColumn(
        "leans", is_toxic_associated | F.col("stem_leans").eqNullSafe(True)
    ).drop("stem", "stem_leans")
    words = _apply_discount(store(words), continuation_totals)
    pooled_total = max(sum(continuation_totals), 1)

    def scale_factors(level_totals: Row) -> dict[str, float]:
        return {
            label: total / pooled_total
            for label, total in level_totals.total.asDict().items()
        }

    stem_totals = (
        _sum_discounted_counts(stems)
        .select(
            *_total_and_backoff_mass(
                F.lit(pooled_total), dict.fromkeys(_ClassTotals._fields, 1.0)
            )
        )
        .first()
    )
    word_totals = (
        _sum_discounted_counts(words)
        .select(
            *_total_and_backoff_mass(F.lit(pooled_total), scale_factors(stem_totals))
        )
        .first()
    )

    def stem_backoff_prob(
        label: str, discounted_count: Column | float
    ) -> Column | float:
        stem_prob = (
            discounted_count / stem_totals.total[label]
            + stem_totals.left[label] / 2**STEM_BITS
        )
        return word_totals.left[label] * stem_prob / 2**SPELLING_BITS

    unknown_probs = {
        label: stem_backoff_prob(label, 0.0) for label in _ClassTotals._fields
    }
    stems = stems.select(
        "stem",
        "occurrences",
        "leans",
        _struct_by_class(
            lambda label: stem_backoff_prob(label, F.col("kept")[label])
        ).alias("probability"),
        _struct_by_class(lambda label: F.lit(unknown_probs[label])).alias("fallback"),
    )
    fallback = _struct_by_class(
        lambda label: stem_backoff_prob(
            label, F.coalesce(F.col("stem_kept")[label], F.lit(0.0))
        )
    )
    probability = _struct_by_class(
        lambda label: F.col("kept")[label] / word_totals.total[label] + fallback[label]
    )
    words = words.select(
        "word",
        "occurrences",
        "followed",
        "leans",
        probability.alias("probability"),
        fallback.alias("fallback"),
    )
    return _LowerOrderModels(unknown_probs, stems, words, scale_factors(word_totals))


def _fit_bigram_order(
    bigram_counts: DataFrame, lower_orders: _LowerOrderModels, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Fit the context and bigram tables. A bigram is also toxic-associated if its second word is."""
    totals = _ClassTotals.of(bigram_counts)
    word_lookup = lower_orders.words.selectExpr(
        "word", "leans AS word_leans", "probability AS alone"
    )
    bigrams = skew_aware_join(
        _filter_by_min_count(bigram_counts, _pooled_count()),
        word_lookup,
        ["word"],
        "inner",
        ["context"],
    )
    bigrams = bigrams.withColumn(
        "leans", _has_toxic_association(F.col("settings"), totals) | F.col("word_leans")
    )
    bigrams = _apply_discount(store(bigrams.drop("settings", "word_leans")), totals)

    contexts = _sum_discounted_counts(bigrams, "context").join(
        lower_orders.words.selectExpr("word AS context", "followed"), "context"
    )
    contexts = store(
        contexts.select(
            "context",
            "followed",
            *_total_and_backoff_mass(F.col("followed"), lower_orders.scale),
        )
    )
    fallback = _struct_by_class(
        lambda label: F.col("left")[label] * F.col("alone")[label]
    )
    probability = _struct_by_class(
        lambda label: F.col("kept")[label] / F.col("total")[label] + fallback[label]
    )
    bigrams = skew_aware_join(bigrams, contexts, ["context"], "inner", ["word"]).select(
        "context",
        "word",
        "occurrences",
        "leans",
        probability.alias("probability"),
        fallback.alias("fallback"),
    )
    contexts = contexts.selectExpr(
        "context", "followed AS occurrences", "left AS probability"
    )
    return (
        contexts.withColumn("fallback", _struct_by_class(lambda label: F.lit(1.0))),
        bigrams,
    )


def fit_model_pair(examples: DataFrame, store: Materializer) -> ModelPair:
    """Fit both models on rows with ``text`` and a 0/1 ``toxic`` label. They are identical if no example is toxic."""
    bigram_counts = store(_count_bigrams(examples))
    lower_orders = _fit_lower_orders(store(_count_unigrams(bigram_counts)), store)
    return ModelPair(
        lower_orders.unknown,
        lower_orders.stems,
        lower_orders.words,
        *_fit_bigram_order(bigram_counts, lower_orders, store),
    )
