"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import jobs
from tallyloom.llm.embedding_dedup import PivotIndex, find_similar_vectors
from tests.comparing import assert_same_rows
from tests.llm.test_near_dedup import reference_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def run_similarity_search(spark, vectors: np.ndarray, index: PivotIndex) -> list:
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    return sorted(
        find_similar_vectors(
            spark.createDataFrame(table).repartition(3), index
        ).collect()
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    component_ids = [
        min(component)
        for component in reference_connected_components(
            len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
        )
    ]
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    "index", [PivotIndex(), PivotIndex(listed_under=8, list_pivots=2, max_pivots=60)]
)
def test_high_recall_and_no_false_positives_near_threshold(spark, index):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(4000, 64)))
    above_threshold = rotate_to_cosine(centres[:2000], 0.9501, rng)
    below_threshold = rotate_to_cosine(centres[2000:], 0.9499, rng)
    results = run_similarity_search(
        spark, np.vstack([centres, above_threshold, below_threshold]), index
    )
    assert np.mean([row.n_links for row in results[:2000]]) >= 0.97
    assert all(row.n_links <= 1 for row in results) and not any(
        row.n_links for row in results[2000:4000]
    )


def test_near_duplicate_cluster_link_counts_are_exact_across_tiles(
    spark, without_broadcasts
):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(600, 32)))
    cluster = rotate_to_cosine(np.tile(background[:1], (300, 1)), 0.99, rng)
    chain = [background[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.985, rng))
    vectors = rng.permutation(
        np.vstack([background, cluster, cluster[:20], 3 * background[5:9], *chain])
    )
    assert_same_rows(
        run_similarity_search(spark, vectors, PivotIndex(block_vectors=64)),
        brute_force_dedup(vectors),
    )


def test_loose_cluster_link_counts_are_exact_inside_and_outside_core(spark):
    rng = np.random.default_rng(3)
    centre = np.tile(normalize_vectors(rng.normal(size=(1, 8))), (100, 1))
    vectors = np.vstack(
        [
            rotate_to_cosine(centre, cosine, rng)
            for cosine in (0.999, 0.988, 0.986, 0.97)
        ]
    )
    assert_same_rows(
        run_similarity_search(spark, vectors, PivotIndex(block_vectors=50)),
        brute_force_dedup(vectors),
    )


def test_tight_cluster_skips_tiling_even_with_small_blocks(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_to_cosine(
        np.tile(normalize_vectors(rng.normal(size=(1, 16))), (50_000, 1)), 0.995, rng
    )
    assert {
        row[1:3]
        for row in run_similarity_search(spark, cluster, PivotIndex(block_vectors=2))
    } == {(49_999, 0)}


def test_invalid_vectors_have_no_links(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [1e300, 1e299]),
        (22, [1.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    df = spark.createDataFrame(
        [
            *enumerate(invalid_vectors),
            *valid_rows,
            (24, [-1.0, 0.0]),
            (24, [-1.0, 0.0]),
        ],
        SCHEMA,
    )
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(14), 22, 23)]
    expected_linked = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (24, 1, 24, True),
        (24, 1, 24, True),
    ]
    conflicting_columns_df = df.selectExpr("*", "1 AS key", "2 AS node", "3 AS n_links")
    assert_same_rows(
        find_similar_vectors(conflicting_columns_df),
        expected_singletons + expected_linked,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        jobs.read_corpus_table(spark, small_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert_same_rows(
        jobs.similar_embeddings(spark, small_dir), brute_force_dedup(vectors)
    )
