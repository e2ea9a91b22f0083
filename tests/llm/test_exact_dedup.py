"""Test exact deduplication against handcrafted cases and a reference window query."""

from hashlib import sha256

import numpy as np
import pytest

from tallyloom.llm import exact_dedup, jobs
from tallyloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tallyloom.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_job_matches_reference_sql(spark, corpus_dir):
    assert_same_rows(
        jobs.exact_duplicates(spark, corpus_dir),
        run_duckdb_query(EXACT_DUPLICATES_SQL, corpus_dir),
    )


def test_lowercases_only_ascii_and_treats_null_as_empty(spark):
    rows = [(1, "Äb C"), (2, "ÄB c"), (3, "äb c"), (4, None), (5, ""), (None, "äB C")]
    upper_hash, lower_hash, empty_hash = (
        sha256(text.encode()).hexdigest() for text in ("Äb c", "äb c", "")
    )
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows)).drop("row_key"),
        [
            (1, 1, 2, True, upper_hash),
            (2, 1, 2, False, upper_hash),
            (3, 3, 2, True, lower_hash),
            (None, 3, 2, False, lower_hash),
            (4, 4, 2, True, empty_hash),
            (5, 4, 2, False, empty_hash),
        ],
    )


def test_multi_round_merge_handles_hot_key(spark, monkeypatch, without_broadcasts):
    monkeypatch.setattr(exact_dedup, "RUN_RECORDS", 100)
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id % 700}" for doc_id in range(2400)
    ]
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts), partitions=8), keep="largest", fan_in=2
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    expected = [
        (doc_id, max_ids[text], texts.count(text), doc_id == max_ids[text])
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )


def test_hash_collision_does_not_merge_distinct_texts():
    def make_run(*records: tuple[bytes, int]) -> np.ndarray:
        return np.array(
            [(text * 32, 7, 1, 0, doc_id, 0, doc_id, 1) for text, doc_id in records],
            exact_dedup._RECORD_DTYPE,
        )

    merged = merge_runs(
        [
            make_run((b"a", 5), (b"b", 6)),
            make_run((b"a", 3), (b"b", 8)),
            make_run((b"a", 4)),
        ]
    )
    assert merged[["ranked_id", "copies"]].tolist() == [(3, 3), (6, 2)]


@pytest.mark.parametrize("salted", [False, True])
def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(
    spark, request, salted
):
    if salted:
        request.getfixturevalue("without_broadcasts")
    input_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 3, 4, 5, 6, 6, None, -(2**63), 2**63 - 1)],
    )
    input_rows = input_df.collect()
    assert all(row in input_rows for row in deduped_df.collect())
