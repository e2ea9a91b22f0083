"""Test near-duplicate detection against brute force, and MinHash signatures against exact Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import jobs
from tallyloom.llm.bag_minhash import build_shingle_bags, compute_signatures
from tallyloom.llm.components import connected_components
from tallyloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tallyloom.llm.words import all_but_spaces
from tallyloom.sources.scratch import scratch_tables
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_corpus_rows,
    with_conflicting_columns,
)


def count_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_connected_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        merged = components[src] | components[dst]
        for node in merged:
            components[node] = merged
    return components


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [
        {
            (shingle, i)
            for shingle, count in count_shingles(row[1]).items()
            for i in range(count)
        }
        for row in rows
    ]

    def jaccard_similarity(left: int, right: int) -> float:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap / (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)

    clusters = reference_connected_components(
        len(rows),
        (
            pair
            for pair in combinations(range(len(rows)), 2)
            if jaccard_similarity(*pair) >= 0.8
        ),
    )
    representatives = [
        min(cluster, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for cluster in clusters
    ]
    return [
        (row[0], rows[representatives[i]][0], len(clusters[i]), representatives[i] == i)
        for i, row in enumerate(rows)
    ]


def signed(texts: list[str], signature_size: int) -> np.ndarray:
    return compute_signatures(
        build_shingle_bags(pa.array(texts), 1, all_but_spaces()), signature_size
    )


@pytest.mark.parametrize(
    ("one", "other", "similarity"),
    [
        ("a", "a " * 3, 1 / 3),
        ("a " * 5 + "b", "a " * 7 + "c", 5 / 9),
        ("a " * 300, "a " * 400, 0.75),
        ("a b", "c", 0),
    ],
)
def test_signatures_estimate_multiset_jaccard_similarity(one, other, similarity):
    left_signature, right_signature = signed([one, other], 16_384)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        similarity, abs=0.015
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(i, i**2) for i in range(30)]
    assert np.array_equal(
        signed(texts, 64), np.vstack([signed([text], 64) for text in texts])
    )


def test_job_matches_brute_force_clusters(spark, corpus_dir):
    assert_same_rows(
        jobs.near_duplicates(spark, corpus_dir),
        brute_force_dedup(read_corpus_rows(corpus_dir)),
    )


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    words = [f"word{i}" for i in range(104)]
    phrase = "one two three four five six "
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:84]).upper()),
        (3, " ".join(words[21:])),
        (4, phrase * 10),
        (5, phrase * 20),
        (6, phrase * 22),
    ]
    clusters_df = find_near_duplicates(documents(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(clusters_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5)])


@pytest.mark.parametrize("salted", [False, True])
def test_sparse_cluster_stays_connected_across_blocks(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    variants = [generate_text("family", 150)]
    for seed in range(200):
        variants.append(
            replace_random_words(rng.choice(variants), rng.randint(1, 5), seed)
        )
    boilerplate = [
        f"{generate_text('passage', 60)} {generate_text(seed, 4 + seed % 9)}"
        for seed in range(80)
    ]
    texts = [*variants, *boilerplate, *[variants[7]] * 150]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_shingles=5000)
    )
    assert_same_rows(result_df.drop("row_key"), brute_force_dedup(rows))


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    input_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.dtypes == input_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(make_edge_case_rows()) if row[3]],
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (500, 500),
    ]
    with scratch_tables(spark) as store:
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert_same_rows(
            components_df,
            [(node, 0) for node in range(1, 100)]
            + [(node, 200) for node in range(201, 400)],
        )
