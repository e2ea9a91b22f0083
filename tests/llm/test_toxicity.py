"""Test toxicity accuracy on held-out data and verify language model probabilities. All insults are synthetic."""

import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import jobs
from tallyloom.llm.kneser_ney import (
    SPELLING_BITS,
    STEM_BITS,
    TEXT_START,
    ModelPair,
    fit_model_pair,
    word_ids,
)
from tallyloom.llm.likelihood_ratio import LikelihoodRatio, build_likelihood_ratio
from tallyloom.llm.toxicity import ToxicityFit, ToxicityModel, drop_toxic, fit_toxicity
from tallyloom.llm.words import letters_and_digits
from tallyloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)

# Two toxic words, and a bigram that is toxic although both of its words are common.
INSULTS = ("grelbish", "snarfhead", "w9x w7x")


def insert_insult(text: str, insult: str) -> str:
    rng, words = random.Random(text), text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def training_rows() -> list[tuple[int, str]]:
    """Return (doc_id, text) training rows. Documents whose ID is divisible by ten are toxic."""
    texts = [generate_text(seed, 100, 500) for seed in range(1500)]
    rows = [
        (doc_id, insert_insult(text, INSULTS[doc_id % 3]) if doc_id % 10 == 0 else text)
        for doc_id, text in enumerate(texts)
    ]
    # One toxic text is heavily duplicated; the model must not learn its benign words as toxic.
    return rows + [
        (2000 + 10 * i, insert_insult("a quiet harbour town by the sea", "grelbish"))
        for i in range(40)
    ]


@pytest.fixture(scope="module")
def fit(spark) -> ToxicityFit:
    rows = training_rows()
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows],
        "doc_id long, toxic int",
    )
    return fit_toxicity(documents(spark, rows), labels_df)


@pytest.fixture(scope="module")
def model(fit) -> ToxicityModel:
    return fit.model


def scores(spark, model: ToxicityModel, texts: list[str]) -> np.ndarray:
    return np.array(
        [
            row.score
            for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
        ]
    )


@pytest.mark.parametrize("insult", [*INSULTS, "GRELBISH!", "snarfheaded"])
def test_detects_toxic_words_phrases_and_variants_in_unseen_texts(spark, model, insult):
    texts = [
        insert_insult(generate_text(("unseen", i), 100, 500), insult) for i in range(40)
    ]
    assert np.mean(scores(spark, model, texts) >= 0.3) >= 0.95


def test_clean_texts_have_low_false_positive_rate(spark, model):
    assert (
        np.mean(
            scores(
                spark,
                model,
                [generate_text(("clean", i), 100, 500) for i in range(200)],
            )
            >= 0.3
        )
        <= 0.02
    )
    assert all(
        scores(
            spark,
            model,
            ["a quiet harbour town by the sea", "never seen before", "", "?!"],
        )
        < 0.3
    )


def test_toxic_content_scores_equally_at_start_and_end_of_long_text(spark, model):
    clean_text = generate_text("long", 200_000, 500)
    toxic_text = " grelbish" * 8000
    suffix_score, prefix_score, clean_score = scores(
        spark,
        model,
        [clean_text + toxic_text, f"{toxic_text} {clean_text}", clean_text],
    )
    assert (
        suffix_score == pytest.approx(prefix_score, rel=1e-3)
        and suffix_score > 0.3 > clean_score
    )


class ReferenceBackoffModels:
    """Dictionary-backed reference implementation of a model pair, using standard per-word backoff."""

    def __init__(self, models: ModelPair):
        self.unknown = np.array([models.unknown["ordinary"], models.unknown["toxic"]])
        self.stems = {
            row.stem: np.array(row.probability) for row in models.stems.collect()
        }
        self.words = {
            row.word: np.array(row.probability) for row in models.words.collect()
        }
        self.left = {
            row.context: np.array(row.probability) for row in models.contexts.collect()
        }
        self.pairs = {
            (row.context, row.word): np.array(row.probability)
            for row in models.pairs.collect()
        }

    def by_stem(self, word: int) -> np.ndarray:
        return self.stems.get(word >> SPELLING_BITS, self.unknown)

    def probability(self, context: int, word: int) -> np.ndarray:
        return self.pairs.get(
            (context, word),
            self.left.get(context, 1) * self.words.get(word, self.by_stem(word)),
        )

    def log_ratio(self, text: str) -> float:
        probabilities = (
            self.probability(*bigram)
            for bigram in pairwise([TEXT_START, *get_word_ids(text)])
        )
        return sum(np.log(toxic / ordinary) for ordinary, toxic in probabilities)


def get_word_ids(text: str) -> list[int]:
    return word_ids(pa.array([text]), letters_and_digits())[0].tolist()


def fit_models(spark, rows: list[tuple[str, int]]) -> ModelPair:
    return fit_model_pair(
        spark.createDataFrame(rows, "text string, toxic int"), materialize
    )


def log_ratios(spark, ratio: LikelihoodRatio, texts: list[str]) -> list[float]:
    return [
        row.log_ratio
        for row in sorted(ratio.compare(documents(spark, enumerate(texts))).collect())
    ]


@pytest.fixture(scope="module")
def models(spark) -> ModelPair:
    return fit_models(
        spark, [(text, int(doc_id % 10 == 0)) for doc_id, text in training_rows()]
    )


def test_conditional_probabilities_sum_to_one_in_both_models(models):
    reference = ReferenceBackoffModels(models)
    total_stem_mass = 2**SPELLING_BITS * (
        sum(reference.stems.values())
        + (2**STEM_BITS - len(reference.stems)) * reference.unknown
    )
    oov_mass = total_stem_mass - sum(map(reference.by_stem, reference.words))
    for context in get_word_ids("w1x w9x grelbish unheard"):
        vocab_mass = sum(
            reference.probability(context, word) for word in reference.words
        )
        assert vocab_mass + reference.left.get(context, 1) * oov_mass == pytest.approx(
            [1, 1]
        )


def test_probability_interpolates_discounted_count_and_continuation_probability(
    spark, without_broadcasts
):
    reference = ReferenceBackoffModels(
        fit_models(spark, [(text, 0) for text in ["a x"] * 4 + ["a y", "b x", "c x"]])
    )
    # "a" occurs five times as a context, four of them before "x", which ends three of the seven distinct bigrams.
    expected = (4 - 0.75) / 5 + (0.75 + 1) / 5 * (3 - 0.75) / 7
    assert reference.probability(*get_word_ids("a x")) == pytest.approx(
        [expected] * 2, 1e-5
    )


def test_every_frequent_bigram_has_an_entry(models):
    reference = ReferenceBackoffModels(models)
    bigram_counts = Counter(
        bigram
        for _, text in training_rows()
        for bigram in pairwise([TEXT_START, *get_word_ids(text)])
    )
    assert set(reference.pairs) == {
        bigram
        for bigram, count in bigram_counts.items()
        if count >= 3 and bigram[1] in reference.words
    }


@pytest.mark.parametrize("level", ["stems", "words", "pairs"])
def test_neutral_entries_cancel_out(models, level):
    neutral_rows = getattr(models, level).filter("NOT leans").collect()
    ordinary, toxic = np.array(
        [np.divide(row.probability, row.fallback) for row in neutral_rows]
    ).T
    assert toxic == pytest.approx(ordinary, rel=1e-12)


@pytest.mark.parametrize("broadcast_weights", [0, 50, 200, 500, 5000, 10**6])
def test_log_ratios_match_reference_backoff_for_any_broadcast_limit(
    spark, models, without_broadcasts, broadcast_weights
):
    texts = [
        "",
        "?!",
        "grelbish",
        "snarfheaded w9x w7x",
        "unheard " * 3000,
        *(generate_text(seed, 80, 900) for seed in range(20)),
    ]
    ratio = build_likelihood_ratio(models, broadcast_weights)
    common_weights, bloom_filter = ratio.broadcast.value
    assert (
        len(common_weights) <= broadcast_weights
        and len(bloom_filter) <= broadcast_weights + 1
    )
    num_discriminative = sum(
        level_df.filter("leans").count()
        for level_df in (models.stems, models.words, models.pairs)
    )
    num_weights = num_discriminative + models.contexts.count()
    assert num_weights > 200 and (ratio.rare is None) == (
        broadcast_weights >= num_weights
    )
    assert (
        len(common_weights) + (ratio.rare.count() if ratio.rare else 0) == num_weights
    )
    assert log_ratios(spark, ratio, texts) == pytest.approx(
        list(map(ReferenceBackoffModels(models).log_ratio, texts)), abs=1e-8
    )


def test_small_broadcast_limit_preserves_toxic_weights(spark):
    rows = [
        (
            (
                insert_insult(generate_text(i, 60), "grelbish")
                if i < 30
                else generate_text(i, 60)
            ),
            int(i < 30),
        )
        for i in range(300)
    ]
    assert (
        log_ratios(
            spark,
            build_likelihood_ratio(fit_models(spark, rows), broadcast_weights=10),
            ["grelbish"],
        )[0]
        > 3
    )


def test_fit_scores_match_model_scores(spark, fit):
    assert_same_rows(
        fit.scores.drop("row_key"),
        fit.model.score(documents(spark, training_rows())).drop("row_key"),
    )


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    toxic_rows = [(5, "grelbish " * 9, "a"), (None, "snarfhead " * 9, None)]
    input_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows * 2)
    )
    filtered_df = drop_toxic(input_df, model.score(input_df), 0.3)
    assert_same_rows(
        filtered_df, with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )


def test_job_scores_every_document(spark, corpus_dir):
    scored_rows = jobs.toxicity_scores(spark, corpus_dir).collect()
    expected = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, *_ in read_corpus_rows(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in scored_rows], expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    labels_df = jobs.read_corpus_table(spark, large_dir, "labels")
    scored_df = spark.createDataFrame(jobs.toxicity_scores(spark, large_dir).toArrow())
    held_out_df = scored_df.filter("held_out").join(labels_df, "doc_id")
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives >= 0.95
        and true_positives / actual_positives >= 0.9
    )

    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    flipped_labels_df = labels_df.join(scored_df, "doc_id").selectExpr(
        "doc_id", "if(held_out, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scored_df)
