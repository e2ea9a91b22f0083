"""End-to-end tests that check each corpus pipeline stage against the previous stage's output."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tallyloom.llm import jobs
from tallyloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.test_mixing import expected_capped_targets
from tests.llm.test_near_dedup import brute_force_dedup
from tests.llm.test_packing import assert_round_trip


def count_words_by_source(rows: list) -> Counter:
    return sum(
        (Counter({row.source: len(row.text.split())}) for row in rows), Counter()
    )


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, tokenizer_dir):
    results = [jobs.read_corpus_table(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], medium_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, exact_deduped, near_deduped, mixed, packed = (
        result.collect() for result in results
    )

    toxic_ids = {
        row.doc_id
        for row in jobs.toxicity_scores(spark, medium_dir)
        .filter("predicted = 1")
        .collect()
    }
    assert_same_rows(non_toxic, [row for row in raw if row.doc_id not in toxic_ids])
    assert_same_rows(
        exact_deduped,
        {row.text.encode().lower(): row for row in sorted(non_toxic)}.values(),
    )
    assert_same_rows(
        near_deduped,
        [
            row
            for row, (*_, is_kept) in zip(
                exact_deduped, brute_force_dedup(exact_deduped)
            )
            if is_kept
        ],
    )
    assert len(raw) > len(non_toxic) > len(exact_deduped) > len(near_deduped)

    source_counts = dict(sorted(count_words_by_source(near_deduped).items()))
    mixed_counts = count_words_by_source(mixed)
    assert all(
        abs(mixed_counts[source] - target) <= 0.5
        for source, target in zip(
            source_counts, expected_capped_targets([*source_counts.values()])
        )
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert_round_trip(
        packed,
        mixed,
        Tokenizer.from_file(f"{tokenizer_dir}/{jobs.PACKING_TOKENIZER}"),
        2048,
    )


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, odd_corpus).collect()
    }
    assert packed_ids == {4, 5, 6, None, -(2**63)}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
