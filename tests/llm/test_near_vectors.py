"""Tests for LSH near-duplicate vector detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lookthrough.llm import near_vectors
from lookthrough.llm.near_vectors import PStableLSH, find_near_duplicate_vectors
from lookthrough.llm.queries import near_duplicate_embeddings
from lookthrough.sources.register import read_table
from tests.llm.corpora import collect_by_id, add_conflicting_columns, min_component_ids

SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = "n_links", "component_id", "kept"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def turned(rng: np.random.Generator, centres: np.ndarray, cosines) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to ``centres``."""
    noise = rng.standard_normal(centres.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(noise - np.vecdot(noise, centres)[:, None] * centres)
    return cosines * centres + np.sqrt(1 - cosines**2) * orthogonal


def run_deduplication(
    spark, matrix: np.ndarray, labels, lsh=PStableLSH()
) -> list[tuple]:
    rows = list(zip(range(len(matrix)), matrix.tolist(), map(int, labels)))
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), lsh, label="label"
    )
    return collect_by_id(result_df, *RESULT_COLUMNS)


def brute_force(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (
        l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93
    ) & np.equal.outer(labels, labels)
    roots = min_component_ids(len(matrix), zip(*np.nonzero(np.triu(adjacency, 1))))
    return [(adjacency[i].sum() - 1, root, root == i) for i, root in enumerate(roots)]


def test_cliques_and_tiles_count_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(near_vectors, "CROWDED_BUCKET", 8)
    rng = np.random.default_rng(1)
    centres = np.repeat(
        l2_normalize(rng.standard_normal((4, 16))), [400, 100, 30, 3], axis=0
    )
    neighbours = turned(
        rng, centres, rng.choice([1, 0.9999, 0.995, 0.97, 0.94, 0.9], len(centres))
    )
    matrix = rng.permutation(np.r_[neighbours, rng.standard_normal((200, 16))])
    matrix, labels = (
        matrix * rng.uniform(0.1, 9, (len(matrix), 1)),
        rng.random(len(matrix)) < 0.2,
    )
    high_recall_lsh = PStableLSH(recall=1 - 1e-8, projections=3)
    assert run_deduplication(spark, matrix, labels, high_recall_lsh) == brute_force(
        matrix, labels
    )


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((1_500, 64)))
    neighbours = turned(rng, centres, [0.930001] * 1_000 + [0.929999] * 500)
    link_counts = [
        row[0]
        for row in run_deduplication(spark, np.r_[centres, neighbours], [0] * 3_000)
    ]
    assert np.mean(link_counts[:1_000]) >= 0.97
    assert max(link_counts) == 1 and not any(link_counts[1_000:1_500])


def test_counts_edges_in_large_cluster_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    cluster = turned(
        rng, np.repeat(l2_normalize(np.ones((1, 8))), 20_000, axis=0), 0.999
    )
    actual = run_deduplication(spark, cluster, [0] * len(cluster))
    assert actual == [(19_999, 0, vec_id == 0) for vec_id in range(20_000)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    items = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 1.0], None)] * 2
    items += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1), ([-1.0, -1.0], 1)]
    n_singletons = len(items)
    items += [([1.0, 1.0], 1), ([1e300, 1e300], 1), ([1e-300, 1e-300], 1)]
    rows = [(vec_id, *item) for vec_id, item in enumerate(items)] * 2 + [
        (None, [1.0, 1.0], 1)
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), label="label"
    )
    expected_cluster = [
        (2, n_singletons, True),
        (2, n_singletons, False),
        (2, n_singletons, False),
    ]
    assert (
        collect_by_id(result_df, *RESULT_COLUMNS)
        == [(0, vec_id, True) for vec_id in range(n_singletons)] + expected_cluster
    )


def test_higher_recall_requires_more_hash_tables():
    assert PStableLSH(recall=0.9).tables < PStableLSH(recall=0.99).tables == 25
    with pytest.raises(ValueError):
        PStableLSH(threshold=1.0)


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    vectors, labels = zip(
        *collect_by_id(
            read_table(spark, corpus_dir, "embeddings"), "embedding", "label"
        )
    )
    expected = brute_force(np.array(vectors), np.array(labels))
    assert (
        collect_by_id(near_duplicate_embeddings(spark, corpus_dir), *RESULT_COLUMNS)
        == expected
    )
